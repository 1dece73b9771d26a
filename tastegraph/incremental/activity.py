"""A persisted table of daily rating aggregates per movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tastegraph.functions.numbers import utc_date
from tastegraph.incremental.versioned import (
    VersionedTable,
    get_pending_batches,
    filter_new_keys,
)

MOVIE_DAY_KEY = ("rated_on", "movie_id")


class MovieActivity:
    """Maintains two tables: ``counted`` (processed ratings) and ``days`` (their count and mean per movie and day).

    A redelivered rating has the same date, so deduplication only checks the dates present in the batch.
    Batches are committed to ``counted`` first and ``days`` then catches up, recovering from any failure in between.
    """

    def __init__(self, spark: SparkSession, path: str):
        ratings_schema = (
            "rated_on date, rating_id bigint, movie_id string, rating double"
        )
        self.counted = VersionedTable(
            spark, f"{path}/counted", ratings_schema, bucket_by="rated_on"
        )
        total_count = F.sum("rating_count")
        merge_aggs = {
            "rating_count": total_count,
            "mean_rating": F.sum(col("mean_rating") * col("rating_count"))
            / total_count,
        }
        daily_schema = (
            "rated_on date, movie_id string, rating_count bigint, mean_rating double"
        )
        self.days = VersionedTable(
            spark, f"{path}/days", daily_schema, MOVIE_DAY_KEY, merge_aggs
        )

    def merge(self, batch_id: str, log: DataFrame) -> None:
        """Aggregate valid log rows by the UTC date of ``rated_at``, counting each ``rating_id`` once."""
        if batch_id not in self.counted.batches():
            dated_ratings = (
                log.withColumn("rated_on", utc_date("rated_at"))
                .select(*self.counted.schema.names)
                .distinct()
            )
            self.counted.commit(
                batch_id,
                filter_new_keys(dated_ratings, self.counted, ["rated_on", "rating_id"]),
            )
        daily_aggs = count("*").alias("rating_count"), avg("rating").alias(
            "mean_rating"
        )
        for pending_id in get_pending_batches(self.counted, self.days):
            self.days.commit(
                pending_id,
                self.counted.read_batch(pending_id)
                .groupBy(*MOVIE_DAY_KEY)
                .agg(*daily_aggs),
            )
