"""Tiered layout for weights too large to broadcast, letting each user's top-k search prune most of them.

Movies are sorted by maximum weight and split into tiers with roughly equal numbers of weights. A rated movie adds at
most its peak weight in a tier to any score in that tier, so one short array per movie gives an upper bound on a user's
scores in every tier. Popular movies account for most of the weights, all of them small, so their tiers have low bounds.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from tastegraph.functions.numbers import ORDER_DIGITS, hash_bucket
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.joins import replicate_to_tiles, lookup_join
from tastegraph.session import task_rows
from tastegraph.sources.scratch import Stored, materialize

MOST_TIERS = 64
MIN_WEIGHTS_PER_TIER = 256

# Number of tiers scanned per user, highest upper bound first, before pruning starts.
FIRST_VISITS = 6

# Peak weights are bucketed on a log2 scale with this resolution, and clamped to this many doublings from 1.
BUCKETS_PER_DOUBLING = 16
MAX_DOUBLINGS = 40


def tier_count(weights: Stored) -> int:
    """Return the number of tiers to split the weights into."""
    return min(MOST_TIERS, weights.rows // MIN_WEIGHTS_PER_TIER)


def _effective_weight() -> Column:
    """Return the absolute weight, or 0 on the diagonal, since users are never recommended movies they have rated."""
    return when(col("movie_a") != col("movie_b"), F.abs("weight")).otherwise(0.0)


def _assign_movie_tiers(weights: Stored, count: int) -> DataFrame:
    log_peak = log2(
        least(
            greatest(F.max(_effective_weight()), lit(2.0**-MAX_DOUBLINGS)),
            lit(2.0**MAX_DOUBLINGS),
        )
    )
    bucket = floor(BUCKETS_PER_DOUBLING * log_peak) * count + hash_bucket(
        count, "movie_a"
    )
    movie_buckets = materialize(
        weights.frame.groupBy("movie_a").agg(
            bucket.alias("grade"), F.count("*").alias("cells")
        )
    )
    # These unpartitioned windows process one row per bucket ("grade"), regardless of the number of movies.
    preceding_cells = F.sum("cells").over(Window.orderBy(desc("grade"))) - col("cells")
    tier = (
        floor(preceding_cells * count / F.sum("cells").over(Window.partitionBy()))
        .cast("int")
        .alias("tier")
    )
    bucket_tiers = (
        movie_buckets.frame.groupBy("grade")
        .agg(F.sum("cells").alias("cells"))
        .select("grade", tier)
    )
    return movie_buckets.frame.join(broadcast(bucket_tiers), "grade").select(
        "movie_a", "tier"
    )


class TieredWeights:
    """Tiered ``(movie_a, movie_b, weight)`` rows, plus each movie's per-tier ``peaks`` (null where it is absent)."""

    def __init__(self, weights: Stored):
        self._count = tier_count(weights)
        tiered = lookup_join(
            weights.frame, _assign_movie_tiers(weights, self._count), ["movie_a"]
        )
        self._weights = materialize(tiered, lowest=F.min("weight"))
        endpoints = stack(
            lit(2), "movie_a", lit(0.0), "movie_b", _effective_weight()
        ).alias("movie_id", "strength")
        peaks = array(
            *(
                F.max(when(col("tier") == tier, col("strength")))
                for tier in range(self._count)
            )
        )
        by_movie = self._weights.frame.select("tier", endpoints).groupBy("movie_id")
        self._peaks = materialize(by_movie.agg(peaks.alias("peaks")))

    def plan(self, ratings: Stored) -> tuple[DataFrame, Stored]:
        """Return the ratings with the ``tiers`` their movies appear in, and each user's ``bounds``, highest first."""
        joined = lookup_join(ratings.frame, self._peaks, ["movie_id"])
        centered_rating = col("rating") - col("fill")
        gain = (
            F.abs(centered_rating)
            if self._weights.totals["lowest"] < 0
            else greatest(centered_rating, lit(0.0))
        )
        sums = array(
            *(
                col("fill") + F.sum(col("gain") * col("peaks")[tier])
                for tier in range(self._count)
            )
        )
        user_sums = (
            joined.withColumn("gain", gain)
            .groupBy("user_id", "fill")
            .agg(sums.alias("sums"))
        )
        bounds = transform(
            "sums",
            lambda total, index: struct(total.alias("bound"), index.alias("tier")),
        )
        sorted_bounds = sort_array(
            F.filter(bounds, lambda tier: tier.bound.isNotNull()), asc=False
        )
        tiers = array_compact(
            transform("peaks", lambda peak, index: when(peak.isNotNull(), index))
        )
        tiered_ratings = materialize(
            joined.withColumn("tiers", tiers).drop("peaks")
        ).frame
        return tiered_ratings, materialize(
            user_sums.select("user_id", sorted_bounds.alias("bounds"))
        )

    def tiles(
        self,
        tiered_ratings: DataFrame,
        selected_tiers: DataFrame | Stored,
        min_tiles: int,
    ) -> DataFrame:
        """Union ratings and weights, replicating each row only to the tiles of the ``(user_id, visited)`` tiers.

        A tier too large for one task is hash-partitioned into shards (``shelf``), and its users are hashed into as many
        blocks as needed. When the fan-out is high, a row is only replicated to the partitions its movie appears in.
        """
        selected_ratings = lookup_join(
            tiered_ratings, selected_tiers, ["user_id"]
        ).withColumn("tiers", array_intersect("tiers", "visited"))
        exploded_ratings = (
            materialize(selected_ratings.drop("visited"))
            .frame.withColumn("tier", explode("tiers"))
            .drop("tiers")
        )
        rating_counts = dict(exploded_ratings.groupBy("tier").count().collect())
        weights = self._weights.frame
        if sum(rating_counts.values()) < self._weights.rows / self._count:
            rated_keys = exploded_ratings.select(
                col("movie_id").alias("movie_b"), "tier"
            ).distinct()
            weights = lookup_join(weights, rated_keys, ["movie_b", "tier"], "left_semi")

        max_side_rows = task_rows(tiered_ratings.sparkSession) / 2
        tier_rows = self._weights.rows / self._count
        block_rows = min(
            max_side_rows, max(tier_rows, sum(rating_counts.values()) / min_tiles)
        )
        num_shards = math.ceil(tier_rows / max_side_rows)
        block_counts = [
            math.ceil(rating_counts.get(tier, 0) / block_rows)
            for tier in range(self._count)
        ]
        num_blocks = lit(block_counts)[col("tier")]
        total_rows = sum(rating_counts.values()) + self._weights.rows
        blocked_ratings = exploded_ratings.withColumn(
            "block", hash_bucket(num_blocks, "user_id")
        )
        sharded_weights = weights.filter(num_blocks > 0).withColumn(
            "shelf", hash_bucket(num_shards, "movie_a")
        )
        movie_shards = sharded_weights.select(
            explode(array(*PAIR_KEY)).alias("movie_id"), "tier", "shelf"
        ).distinct()
        movie_blocks = blocked_ratings.select(
            col("movie_id").alias("movie_b"), "tier", "block"
        ).distinct()
        replicated = (
            replicate_to_tiles(
                blocked_ratings,
                movie_shards,
                num_shards,
                sum(rating_counts.values()) * num_shards / total_rows,
            ),
            replicate_to_tiles(
                sharded_weights,
                movie_blocks,
                num_blocks,
                sum(block_counts) * tier_rows / total_rows,
            ),
        )
        tile = (col("block").cast("bigint") * num_shards + col("shelf")) * (
            self._count + 1
        ) + col("tier")
        combined = DataFrame.unionByName(*replicated, allowMissingColumns=True)
        return combined.withColumn("tile", tile).drop("tier", "block", "shelf")


def select_initial_tiers(bounds: Stored) -> Stored:
    """Return ``(user_id, visited)``: the tiers most likely to contain each user's top movies."""
    return bounds.select(
        "user_id", F.slice("bounds.tier", 1, FIRST_VISITS).alias("visited")
    )


def select_remaining_tiers(bounds: Stored, recommendations: DataFrame) -> DataFrame:
    """Return ``(user_id, visited)``: the remaining tiers whose upper bound reaches the user's k-th best score."""
    kth_scores = recommendations.filter(col("position") == col("wanted")).select(
        "user_id", "score"
    )
    # Subtract a tolerance so that rounding cannot hide a tie.
    threshold = coalesce(
        col("score") - 2 * 10.0**-ORDER_DIGITS * (1 + F.abs("score")), lit(-math.inf)
    )
    candidate_tiers = F.filter(
        F.slice("bounds", FIRST_VISITS + 1, MOST_TIERS),
        lambda tier: tier.bound >= threshold,
    )
    return bounds.frame.join(kth_scores, "user_id", "left").select(
        "user_id", candidate_tiers["tier"].alias("visited")
    )
