"""Serve a stream of recommendation requests."""

import itertools
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from tastegraph.incremental.versioned import VersionedTable, filter_new_keys
from tastegraph.models.base import TableModel
from tastegraph.operators.cooccurrence import cooccurrence_weights
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.recommend import get_requester_ratings, requested_k
from tastegraph.operators.scoring import Scorer
from tastegraph.session import bind_to_session, create_isolated_session, task_count
from tastegraph.sources.scratch import materialize
from tastegraph.streaming.batches import for_each_batch

PARQUET_PAGE_ROWS = 512

# Limits on user IDs collected for predicate pushdown, in total and per scan. Larger sets are joined to all ratings.
MAX_PUSHDOWN_IDS = 4096
IDS_PER_SCAN = 256


@dataclass(frozen=True)
class ServingModel(TableModel):
    """The tables needed to serve requests: the co-occurrence weights and the ratings they were built from.

    Ratings are sorted by user and written in small Parquet pages, so a scan for a few users can skip the other pages.
    """

    weights: DataFrame
    ratings: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> Self:
        """Build the model from ratings that are already deduplicated by user and movie."""
        stored_ratings = materialize(ratings)
        spark = ratings.sparkSession
        sorted_ratings = stored_ratings.frame.repartitionByRange(
            task_count(spark, stored_ratings.rows), *RATING_KEY
        ).sortWithinPartitions(*RATING_KEY)
        small_page_session = create_isolated_session(
            spark, {"parquet.page.row.count.limit": PARQUET_PAGE_ROWS}
        )
        return cls(
            cooccurrence_weights(stored_ratings),
            bind_to_session(small_page_session, sorted_ratings),
        )

    def ratings_around(self, users: DataFrame) -> DataFrame:
        """Return a superset of these users' ratings, pushing their IDs down to the scan if there are few enough."""
        user_ids = sorted(
            row[0]
            for row in users.select("user_id")
            .dropna()
            .distinct()
            .limit(MAX_PUSHDOWN_IDS + 1)
            .collect()
        )
        if len(user_ids) > MAX_PUSHDOWN_IDS:
            return self.ratings
        # Parquet skips pages for each equality predicate, but uses only the min/max range of a long IN list.
        predicates = (
            " OR ".join(f"user_id = {user_id:d}" for user_id in chunk)
            for chunk in itertools.batched(user_ids, IDS_PER_SCAN)
        )
        return reduce(
            DataFrame.union, map(self.ratings.where, predicates), self.ratings.limit(0)
        )


def open_responses_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the responses table: one row per request, with the recommended ``movie_ids`` ranked best first."""
    schema = "request_id bigint, user_id bigint, movie_ids array<string>"
    return VersionedTable(spark, path, schema, bucket_by="request_id")


def serve_requests(
    requests: DataFrame,
    model: ServingModel,
    table: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one response per ``request_id`` to a table from ``open_responses_table``. Unknown users get an empty list.

    The weights are prepared once. Each batch reads and scores only its requesting users. Requests are deduplicated
    against the responses table, so the stream is stateless.
    """
    scorer = Scorer(model.weights)
    scorer.prepare_lists()

    def serve_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_requests = materialize(
            filter_new_keys(batch_df.distinct(), table, ["request_id"])
        ).frame
        recommendations = scorer.recommend(
            get_requester_ratings(new_requests, model.ratings_around(new_requests)),
            col("k"),
        )
        ranked_movies = sort_array(collect_list(struct("position", "movie_id")))
        movies_by_user = recommendations.groupBy("user_id").agg(
            ranked_movies["movie_id"].alias("best")
        )
        movie_ids = coalesce(F.slice("best", 1, "k"), array())
        table.commit(
            batch_name,
            lookup_join(new_requests, movies_by_user, ["user_id"], "left").withColumn(
                "movie_ids", movie_ids
            ),
        )

    return for_each_batch(
        requests.select("request_id", "user_id", requested_k()),
        serve_batch,
        checkpoint_dir,
        interval,
    )
