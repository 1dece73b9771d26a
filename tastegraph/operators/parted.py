"""Score with multiple independent models at once, such as one model per month."""

import math
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tastegraph.functions import kernels
from tastegraph.functions.numbers import ORDER_DIGITS, hash_bucket, explode_buckets
from tastegraph.operators.scoring import RECOMMENDATION_COLUMNS, Scorer
from tastegraph.session import task_rows
from tastegraph.sources.scratch import Stored
from tastegraph.sources.tables import create_small_dataframe


class PartitionedScorer(Scorer):
    """A scorer for weights split into a few partitions with disjoint movies and users, as given by ``partition_fn``.

    The full model may be far too large to broadcast even though each partition fits in a task. Each block of users then
    gets a full copy of just its own partition, so every rating is shuffled once and each user's recommendations are
    finalized in the task that scores them.
    """

    def __init__(
        self, weights: DataFrame | Stored, partition_fn: Callable[[str], Column]
    ):
        super().__init__(weights)
        self._part_of = partition_fn

    def _with_part(self, table: Stored, movie_col: str) -> DataFrame:
        return table.frame.withColumn("part", self._part_of(movie_col).cast("string"))

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return dict(
            self._with_part(self._weights, "movie_b").groupBy("part").count().collect()
        )

    def recommend(
        self, ratings: DataFrame | Stored, k: Column | int, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return the same recommendations as ``Scorer.recommend``."""
        if self.is_broadcast or not 0 < max(
            self._sizes.values(), default=0
        ) <= task_rows(self._spark):
            return super().recommend(ratings, k, fill)
        ratings = self._prepare(ratings, fill, lit(k).alias("wanted"))
        kernel = partial(kernels.best_scores, digits=ORDER_DIGITS)
        build_tiles = partial(self._tiles_by_part, ratings)
        return self._apply(
            kernel, ratings, (*RECOMMENDATION_COLUMNS, "wanted"), build_tiles
        ).select(*RECOMMENDATION_COLUMNS)

    def _tiles_by_part(self, ratings: Stored, min_tiles: int) -> DataFrame:
        """Union ratings and weights, replicating each partition's weights to that partition's user blocks."""
        part_ratings = self._with_part(ratings, "movie_id")
        layout = []
        num_tiles = 0
        for part, num_ratings in sorted(part_ratings.groupBy("part").count().collect()):
            rows_per_block = min(
                task_rows(self._spark) / 2,
                max(self._sizes.get(part, 0), ratings.rows / min_tiles),
            )
            layout.append(
                (part, num_tiles, num_blocks := math.ceil(num_ratings / rows_per_block))
            )
            num_tiles += num_blocks
        layout_df = broadcast(
            create_small_dataframe(
                self._spark, layout, "part string, first int, blocks int"
            )
        )
        block_ratings = part_ratings.join(layout_df, "part").withColumn(
            "block", hash_bucket(col("blocks"), "user_id")
        )
        part_weights = self._with_part(self._weights, "movie_b").join(layout_df, "part")
        combined = block_ratings.unionByName(
            part_weights.withColumn("block", explode_buckets(col("blocks"))),
            allowMissingColumns=True,
        )
        return combined.withColumn("tile", col("first") + col("block")).drop(
            "part", "first", "blocks", "block"
        )
