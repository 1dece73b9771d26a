"""A published recommendations table that is updated incrementally by applying diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tastegraph.incremental.versioned import VersionedTable

SLOT_KEY = ("user_id", "position")


def diff_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the changed slots with ``old_movie_id``, ``new_movie_id`` and an insert, update or delete ``action``."""
    old_slots = old_lists.select(*SLOT_KEY, col("movie_id").alias("old_movie_id"))
    new_slots = new_lists.select(*SLOT_KEY, col("movie_id").alias("new_movie_id"))
    action = (
        when(isnull("old_movie_id"), "insert")
        .when(isnull("new_movie_id"), "delete")
        .otherwise("update")
    )
    is_changed = ~col("old_movie_id").eqNullSafe(col("new_movie_id"))
    return (
        old_slots.join(new_slots, list(SLOT_KEY), "full")
        .filter(is_changed)
        .withColumn("action", action)
    )


class PublishedLists:
    """Stores the latest published recommendations as ``(user_id, position, movie_id)`` rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id bigint, position int, movie_id string"
        self.table = VersionedTable(
            spark, path, schema, SLOT_KEY, deleted=isnull("movie_id")
        )

    def publish(self, batch_id: str, recommendations: DataFrame) -> bool:
        """Overwrite the whole table."""
        return self.table.commit(batch_id, recommendations, replace=True)

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Write only the changed slots. Changes hold final values, so applying them is idempotent."""
        return self.table.commit(
            batch_id, changes.withColumnRenamed("new_movie_id", "movie_id")
        )
