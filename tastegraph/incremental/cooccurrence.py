"""A persisted co-occurrence model that is updated incrementally with new ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from tastegraph.incremental.versioned import (
    VersionedTable,
    get_pending_batches,
    filter_new_keys,
)
from tastegraph.operators.cooccurrence import PAIR_KEY, alias_pair_side, mirror
from tastegraph.operators.joins import tiled_join
from tastegraph.operators.ratings import RATING_KEY, rated_cells
from tastegraph.sources.scratch import materialize


def compute_pair_deltas(new_cells: DataFrame, existing_cells: DataFrame) -> DataFrame:
    """Compute pair count increments from ``new_cells`` and the same users' ``existing_cells``, skipping old pairs."""
    all_cells = materialize(
        new_cells.withColumn("is_old", lit(False)).union(
            existing_cells.withColumn("is_old", lit(True))
        )
    )
    pairs = tiled_join(
        alias_pair_side(new_cells, "a"),
        alias_pair_side(all_cells.frame, "b"),
        ["user_id"],
    )
    unique_pairs = pairs.filter(col("is_old_b") | (col("movie_a") <= col("movie_b")))
    upper_triangle = unique_pairs.groupBy(
        least(*PAIR_KEY).alias("movie_a"), greatest(*PAIR_KEY).alias("movie_b")
    )
    return mirror(upper_triangle.agg(count("*").alias("pair_count")))


class CooccurrenceCounts:
    """Maintains two tables: ``histories`` (movies rated by each user) and ``counts`` (common raters per movie pair).

    Batches are committed to ``histories`` first and ``counts`` then catches up. A failure between the two commits
    leaves ``counts`` at the last complete batch, and the next merge applies the pending ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        history_schema = "user_id bigint, movie_id string"
        self.histories = VersionedTable(
            spark, f"{path}/histories", history_schema, bucket_by="user_id"
        )
        self.counts = VersionedTable(
            spark,
            f"{path}/counts",
            "movie_a string, movie_b string, pair_count bigint",
            PAIR_KEY,
            fold={"pair_count": F.sum("pair_count")},
        )

    def merge(self, batch_id: str, log: DataFrame) -> None:
        """Merge a batch of log rows, reading only its users' buckets and pairing only their newly rated movies."""
        self.merge_cells(batch_id, rated_cells(log))

    def merge_cells(self, batch_id: str, cells: DataFrame) -> None:
        """Like ``merge``, for distinct ``(user_id, movie_id)`` rows."""
        if batch_id not in self.histories.batches():
            self.histories.commit(
                batch_id, filter_new_keys(cells, self.histories, RATING_KEY)
            )
        for pending_id in get_pending_batches(self.histories, self.counts):
            new_cells = self.histories.read_batch(pending_id)
            existing_cells = self.histories.read(
                only=new_cells.select("user_id").distinct(), before=pending_id
            )
            self.counts.commit(
                pending_id, compute_pair_deltas(new_cells, existing_cells)
            )

    def merge_known(
        self,
        batch_id: str,
        new_cells: DataFrame,
        existing_cells: DataFrame,
        unchecked_cells: DataFrame | None = None,
    ) -> None:
        """Merge cells known to be new without a history lookup, given all ``existing_cells`` of their users.

        Pass other users' cells as ``unchecked_cells``; only those users are looked up.
        """
        if batch_id not in self.histories.batches():
            cells = (
                new_cells
                if unchecked_cells is None
                else new_cells.union(
                    filter_new_keys(unchecked_cells, self.histories, RATING_KEY)
                )
            )
            self.histories.commit(batch_id, cells)
        if batch_id not in self.counts.batches():
            if unchecked_cells is not None:
                existing_cells = existing_cells.union(
                    self.histories.read(
                        only=unchecked_cells.select("user_id").distinct(),
                        before=batch_id,
                    )
                )
            self.counts.commit(
                batch_id,
                compute_pair_deltas(
                    self.histories.read_batch(batch_id), existing_cells
                ),
            )
