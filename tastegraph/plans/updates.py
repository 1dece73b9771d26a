"""Incremental updates to stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.crawl import (
    AdjacencyTable,
    apply_fetches,
    get_latest_fetches,
)
from tastegraph.incremental.lists import PublishedLists, diff_lists
from tastegraph.incremental.ratings import CurrentRatings
from tastegraph.jobs.merging import write_merged_ratings
from tastegraph.operators.cooccurrence import PAIR_KEY, normalize_rows
from tastegraph.operators.pagerank import RANK, pagerank_teleport
from tastegraph.operators.ratings import get_latest_ratings
from tastegraph.operators.recommend import recommend_top_k
from tastegraph.plans import inputs
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources.scratch import saved_once
from tastegraph.sources.tables import read_table

# Default cutoff: rows received before this time form the initial state, and the rest form the incremental update.
LAST_BUILD_TIME = datetime(2025, 12, 1, tzinfo=UTC)


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the rating log into the current ratings table in monthly batches."""
    ratings = CurrentRatings(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_ratings"
    )
    ratings.catch_up(read_table(spark, data_dir, "ratings"))
    ratings.table.compact()
    return ratings.table.read()


def merge_rating_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the rating log, rating files and archived histories into one table."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "rating_lines", "history_lines")
    )
    return write_merged_ratings(
        *sources, f"{resolve_output_dir(spark, out_dir)}/merged_ratings"
    ).frame


def update_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_build: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Merge new ratings into a saved co-occurrence model and return the counts before and after."""
    rating_log_df = read_table(spark, data_dir, "ratings")
    model = CooccurrenceCounts(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    model.merge("earlier", rating_log_df.filter(col("received_at") < last_build))
    model.merge("later", rating_log_df.filter(col("received_at") >= last_build))
    old_counts_df = model.counts.read(before="later").withColumnRenamed(
        "pair_count", "old_count"
    )
    comparison_df = normalize_rows(model.counts.read()).join(
        old_counts_df, list(PAIR_KEY), "left"
    )
    return comparison_df.select(
        *PAIR_KEY, coalesce_zero("old_count"), "pair_count", "weight"
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_build: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Refresh the published recommendation lists with new ratings and return only the changes.

    Pass the ``out_dir`` of an interrupted run to resume it.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    rating_log_df = read_table(spark, data_dir, "ratings")
    published_lists = PublishedLists(spark, f"{output_dir}/lists")
    if "earlier" not in published_lists.table.batches():
        published_lists.publish(
            "earlier",
            recommend_top_k(
                get_latest_ratings(
                    rating_log_df.filter(col("received_at") < last_build)
                )
            ),
        )

    def compute_changes() -> DataFrame:
        return diff_lists(
            published_lists.table.read(),
            recommend_top_k(get_latest_ratings(rating_log_df)),
        )

    changes_df = saved_once(spark, f"{output_dir}/changes", compute_changes)
    published_lists.apply("later", changes_df)
    return changes_df


def merge_recrawls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the initial crawl as an adjacency table and upsert the recrawled pages into it."""
    adjacency = AdjacencyTable(spark, f"{resolve_output_dir(spark, out_dir)}/adjacency")
    adjacency.load_crawl(read_table(spark, data_dir, "links"))
    adjacency.merge("recrawls", read_table(spark, data_dir, "recrawls"))
    return adjacency.read()


def pagerank_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 10
) -> DataFrame:
    """Run PageRank on the crawl, then warm-start ``steps`` iterations on the recrawled graph from the saved ranks.

    Pass the ``out_dir`` of an interrupted run to resume it.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    graph = inputs.load_graph(spark, data_dir)
    old_ranks_df = saved_once(
        spark,
        f"{output_dir}/old_ranks",
        lambda: pagerank_teleport(graph).select("page", RANK),
    )

    def compute_new_ranks() -> DataFrame:
        fetches = get_latest_fetches(read_table(spark, data_dir, "recrawls"))
        recrawled_graph = apply_fetches(graph.pages.frame, graph.links.frame, fetches)
        return pagerank_teleport(
            recrawled_graph, previous=old_ranks_df, iterations=steps
        ).select("page", RANK)

    new_ranks_df = saved_once(spark, f"{output_dir}/new_ranks", compute_new_ranks)
    return old_ranks_df.toDF("page", "old_rank").join(
        new_ranks_df.toDF("page", "new_rank"), "page", "full"
    )
