"""Multiply item-item weights by ratings: ``score(u, a) = sum over b of weight(a, b) * rating(u, b)``."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit

from tastegraph.functions import kernels
from tastegraph.functions.numbers import (
    ORDER_DIGITS,
    desc_by_rounded_score,
    hash_bucket,
)
from tastegraph.operators import tiers
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    cooccurrence,
    find_oversized_histories,
    normalize_rows,
)
from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import (
    TILES_PER_TASK,
    replicate_to_tiles,
    fits_broadcast,
    lookup_join,
    tiled_join,
)
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.session import get_broadcast_limit, task_count, task_rows
from tastegraph.sources.scratch import (
    Stored,
    checkpoint_dataframe,
    materialize,
    ensure_materialized,
)

RECOMMENDATION_COLUMNS = ("user_id", "position", "movie_id", "score")

# Number of vectorized multiplications that cost about as much as processing one Spark row.
PRODUCTS_PER_ROW = 16

# Partial scores are streamed, so a task takes this multiple of the usual row count. Larger tasks also hold more
# repeated values.
STREAMED_TASKS = 8

Kernel = Callable[[pa.Table, kernels.PackedWeights], Iterator[pa.RecordBatch]]


def estimate_product_count(weights: Stored, ratings: Stored) -> float:
    """Estimate the number of weight-rating products. A square matrix with n entries averages at most sqrt(n) per row."""
    return ratings.rows * math.sqrt(weights.rows)


def _partition_by_user(ratings: DataFrame, product_count: float) -> DataFrame:
    """Partition ratings by user, sizing the partitions for an estimated ``product_count`` products in total.

    Equal ratings of a movie yield equal products. For large outputs, users with a movie in common are co-located and
    equal ratings are sorted together, so that the products compress well.
    """
    spark = ratings.sparkSession
    if product_count <= task_rows(spark):
        return ratings.repartition(task_count(spark, product_count), "user_id")
    keyed = ratings.withColumn(
        "_first", F.min("rated_movie_id").over(Window.partitionBy("user_id"))
    )
    clustered = keyed.repartitionByRange(
        task_count(spark, product_count / STREAMED_TASKS), "_first", "user_id"
    )
    # Checkpoint the result, because the optimizer would otherwise eliminate a sort below a join.
    return checkpoint_dataframe(
        clustered.sortWithinPartitions("rated_movie_id", "rating", "user_id")
    )


def partial_scores(
    weights: DataFrame | Stored, ratings: DataFrame | Stored
) -> DataFrame:
    """Join ratings to weights and return ``(user_id, movie_id, rated_movie_id, partial_score)`` for each match.

    Extra columns in ``ratings`` are passed through.
    """
    weights, ratings = ensure_materialized(weights), ensure_materialized(ratings)
    ratings_df = ratings.frame.withColumnRenamed("movie_id", "rated_movie_id")
    weights_df = weights.frame.select(
        col("movie_a").alias("movie_id"),
        col("movie_b").alias("rated_movie_id"),
        "weight",
    )
    if fits_broadcast(weights):
        # A user joins to each weight at most once, so the broadcast size check also bounds the work per user.
        joined = _partition_by_user(
            ratings_df, estimate_product_count(weights, ratings)
        ).join(broadcast(weights_df), "rated_movie_id")
    else:
        joined = tiled_join(ratings_df, weights_df, ["rated_movie_id"])
    extra_columns = [
        name for name in ratings.frame.columns if name not in (*RATING_KEY, "rating")
    ]
    return joined.select(
        *RATING_KEY,
        "rated_movie_id",
        (col("weight") * col("rating")).alias("partial_score"),
        *extra_columns,
    )


def sum_scores(partials: DataFrame, value_column: str = "partial_score") -> DataFrame:
    """Sum partial scores into ``(user_id, movie_id, score)`` rows."""
    return partials.groupBy(*RATING_KEY).agg(F.sum(value_column).alias("score"))


def top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` scores with their ``position``, breaking ties by ascending movie id."""
    return top_k(scores, ["user_id"], [desc_by_rounded_score("score"), "movie_id"], k)


class Scorer:
    """Prepares ``(movie_a, movie_b, weight)`` weights once to score any number of rating tables.

    The result equals ``sum_scores(partial_scores(...))``, but the products, hundreds per rating, are never emitted as
    rows. Users are hashed into blocks, and a task sums a block's products in arrays. Weights within the broadcast
    limit are broadcast. Larger ones are hashed by ``movie_a`` into buckets (the ``shelf`` column), and tasks process
    tiles: one user block paired with one bucket. Either way, each score is computed entirely within one task. For
    top-k recommendations, large weights use ``TieredWeights`` instead, and tiers that cannot improve a user's
    recommendations are pruned.

    ``fill`` is the rating imputed for unrated movies, either a number or a column with one value per user. It assumes
    that each row of the weight matrix sums to 1: ``score = fill + sum of weight * (rating - fill)``.
    """

    def __init__(self, weights: DataFrame | Stored, with_masses: bool = False):
        weights = ensure_materialized(
            weights.select(*PAIR_KEY, "weight", *(["mass"] if with_masses else []))
        )
        self._spark = weights.frame.sparkSession
        limit = get_broadcast_limit(self._spark)
        self._weights = (
            materialize(weights.frame)
            if weights.is_derived and weights.size > limit
            else weights
        )
        self.is_broadcast = 0 < self._weights.size <= limit

    @cached_property
    def _packed(self) -> Broadcast | None:
        if not self.is_broadcast:
            return None
        # Broadcast a plain tuple: classes are pickled by name, and executors may not have this package installed.
        return self._spark.sparkContext.broadcast(
            tuple(kernels.pack_weights(self._weights.frame.toArrow()))
        )

    @cached_property
    def _tiers(self) -> tiers.TieredWeights:
        return tiers.TieredWeights(self._weights)

    @classmethod
    def normalizing(
        cls, matrix: DataFrame | Stored, value_column: str = "pair_count"
    ) -> Self:
        """Create a scorer that uses the row-normalized ``matrix`` as its weights."""
        matrix = ensure_materialized(matrix.select(*PAIR_KEY, value_column))
        return cls(
            matrix.derive(normalize_rows(matrix, value_column).drop(value_column))
        )

    def scores(
        self, ratings: DataFrame | Stored, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return ``(user_id, movie_id, score)`` for every movie with a weight to one the user has rated.

        Movies the user has already rated are included.
        """
        return self._apply(
            kernels.all_scores, self._prepare(ratings, fill), (*RATING_KEY, "score")
        )

    def scores_at(
        self, ratings: DataFrame | Stored, pairs: DataFrame, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return ``scores`` for the given distinct user-movie ``pairs`` only, filtering within the tasks."""
        ratings = self._prepare(ratings, fill)
        fill_values = ratings.frame.groupBy("user_id").agg(F.max("fill").alias("fill"))
        requested = lookup_join(
            pairs.select(*RATING_KEY), ratings.derive(fill_values), ["user_id"]
        )
        rows = ratings.frame.unionByName(requested, allowMissingColumns=True)
        return self._apply(
            kernels.wanted_scores, materialize(rows), (*RATING_KEY, "score")
        )

    def scores_of_all(
        self, ratings: DataFrame | Stored, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return dense ``scores`` for every movie in the weights. Movies with no weight to a rated one score ``fill``.

        An anchor movie gets a weight of 0 to all others, and every user rates it with their fill value. This changes
        no score, but generates the missing pairs within the tasks, directly into the output.
        """
        movies = materialize(
            self._weights.frame.select("movie_a").distinct(), anchor=F.min("movie_a")
        )
        anchor = lit(movies.totals["anchor"]).cast(
            movies.frame.schema["movie_a"].dataType
        )
        dense_scorer = Scorer(
            self._weights.frame.union(movies.frame.select("movie_a", anchor, lit(0.0)))
        )
        prepared = self._prepare(ratings, fill).frame
        anchor_ratings = prepared.groupBy("user_id").agg(
            anchor, F.max("fill").alias("rating"), F.max("fill")
        )
        return dense_scorer.scores(prepared.union(anchor_ratings), col("fill"))

    def walk(
        self, seeds: DataFrame | Stored, k: int, steps: int, restart: float
    ) -> DataFrame:
        """Like ``recommend``, but using a random walk with restart.

        Runs ``steps`` iterations of ``p' = (1 - restart) * scores(p) + restart * seeds``. A task runs all iterations
        for its users and emits only their top ``k``, so the weights must be broadcast. Every movie must have a
        self-loop weight.
        """
        if not self.is_broadcast:
            raise ValueError(
                "walking inside the tasks needs weights that can be broadcast"
            )
        kernel = partial(
            kernels.best_walks, steps=steps, restart=restart, digits=ORDER_DIGITS
        )
        seeds = self._prepare(seeds, 0.0, lit(k).alias("wanted"))
        return self._apply(kernel, seeds, (*RECOMMENDATION_COLUMNS, "wanted")).select(
            *RECOMMENDATION_COLUMNS
        )

    def push(self, ratings: DataFrame | Stored, cutoff: Column) -> DataFrame:
        """Return unrated movies' ``scores`` above each user's ``cutoff``, plus a squared norm of all the user's scores.

        The squared norm is the sum of ``score ** 2 / mass`` over movies. It is emitted as partial sums, in rows with a
        null ``movie_id``.
        """
        return self._apply(
            kernels.large_scores,
            self._prepare(ratings, 0.0, cutoff.alias("cutoff")),
            (*RATING_KEY, "score"),
        )

    def prepare_lists(self) -> bool:
        """Build the tiered weights if recommendations need them, and return whether they do.

        Call this outside any scratch scope that would close while the scorer is still in use.
        """
        return (
            not self.is_broadcast
            and tiers.tier_count(self._weights) > tiers.FIRST_VISITS
            and bool(self._tiers)
        )

    def recommend(
        self, ratings: DataFrame | Stored, k: Column | int, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return each user's top ``k`` unrated movies as ``(user_id, position, movie_id, score)``.

        ``k`` may vary by user.
        """
        ratings = self._prepare(ratings, fill, lit(k).alias("wanted"))
        kernel = partial(kernels.best_scores, digits=ORDER_DIGITS)
        get_tile_top_k = partial(
            self._apply, kernel, ratings, (*RECOMMENDATION_COLUMNS, "wanted")
        )
        if self.is_broadcast:
            return get_tile_top_k().select(*RECOMMENDATION_COLUMNS)
        max_k = (
            k
            if isinstance(k, int)
            else ratings.frame.agg(F.max("wanted")).first()[0] or 0
        )

        def merge_top_k(candidates: DataFrame) -> DataFrame:
            return top_k_per_user(candidates, max_k).filter(
                col("position") <= col("wanted")
            )

        if not self.prepare_lists():
            return merge_top_k(get_tile_top_k()).select(*RECOMMENDATION_COLUMNS)
        tiered_ratings, bounds = self._tiers.plan(ratings)
        initial_top_k = materialize(
            merge_top_k(
                get_tile_top_k(
                    partial(
                        self._tiers.tiles,
                        tiered_ratings,
                        tiers.select_initial_tiers(bounds),
                    )
                )
            )
        ).frame
        remaining_top_k = get_tile_top_k(
            partial(
                self._tiers.tiles,
                tiered_ratings,
                tiers.select_remaining_tiers(bounds, initial_top_k),
            )
        )
        return merge_top_k(initial_top_k.union(remaining_top_k)).select(
            *RECOMMENDATION_COLUMNS
        )

    def _prepare(
        self, ratings: DataFrame | Stored, fill: Column | float, *extra_columns: Column
    ) -> Stored:
        numeric_columns = col("rating").cast("double"), lit(fill).cast("double").alias(
            "fill"
        )
        return ensure_materialized(
            ratings.select(*RATING_KEY, *numeric_columns, *extra_columns)
        )

    def _apply(
        self,
        kernel: Kernel,
        ratings: Stored,
        columns: tuple[str, ...],
        build_tiles: Callable[[int], DataFrame] | None = None,
    ) -> DataFrame:
        broadcast_weights = self._packed

        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            if broadcast_weights is not None:
                return kernel(tile, kernels.PackedWeights(*broadcast_weights.value))
            tile_weights = kernels.pack_weights(tile.filter(tile["movie_a"].is_valid()))
            return kernel(tile.filter(tile["movie_a"].is_null()), tile_weights)

        num_tasks = task_count(
            self._spark,
            estimate_product_count(self._weights, ratings) / PRODUCTS_PER_ROW,
        )
        rows = (
            build_tiles
            or partial(
                self._tiles if broadcast_weights is None else self._blocks, ratings
            )
        )(TILES_PER_TASK * num_tasks)
        types = {**dict(rows.dtypes), "position": "int", "score": "double"}
        schema = ", ".join(f"{name} {types[name]}" for name in columns)
        partitioned = rows.withColumn(
            "task", (col("tile") % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "tile").applyInArrow(score_tile, schema)

    def _blocks(self, ratings: Stored, min_tiles: int) -> DataFrame:
        rows = ratings.frame
        max_tile_rows = task_rows(self._spark) / TILES_PER_TASK
        if ratings.rows > max_tile_rows:
            # Drop movies absent from the weights, so that the broadcast size check also bounds each user's history.
            model_movies = self._weights.frame.select(
                explode(array(*PAIR_KEY)).alias("movie_id")
            ).distinct()
            rows = lookup_join(rows, model_movies, ["movie_id"], "left_semi")
        return rows.withColumn(
            "tile",
            hash_bucket(
                max(min_tiles, math.ceil(ratings.rows / max_tile_rows)), "user_id"
            ),
        )

    def _tiles(self, ratings: Stored, min_tiles: int) -> DataFrame:
        """Replicate ratings and weights across tiles and union them into one table.

        When the replication factor is high, a row is sent only to the tiles that reference its movie.
        """
        rows_per_side = (
            min(
                task_rows(self._spark) / 2,
                math.sqrt(ratings.rows * self._weights.rows / min_tiles),
            )
            or 1
        )
        num_blocks, num_buckets = (
            max(1, math.ceil(table.rows / rows_per_side))
            for table in (ratings, self._weights)
        )
        blocked_ratings = ratings.frame.withColumn(
            "block", hash_bucket(num_blocks, "user_id")
        )
        bucketed_weights = self._weights.frame.withColumn(
            "shelf", hash_bucket(num_buckets, "movie_a")
        )
        bucket_routes = bucketed_weights.select(
            explode(array(*PAIR_KEY)).alias("movie_id"), "shelf"
        ).distinct()
        block_routes = blocked_ratings.select(
            col("movie_id").alias("movie_b"), "block"
        ).distinct()
        total_rows = max(1, ratings.rows + self._weights.rows)
        replicated = (
            replicate_to_tiles(
                blocked_ratings,
                bucket_routes,
                num_buckets,
                ratings.rows * num_buckets / total_rows,
            ),
            replicate_to_tiles(
                bucketed_weights,
                block_routes,
                num_blocks,
                self._weights.rows * num_blocks / total_rows,
            ),
        )
        tile = col("block").cast("bigint") * num_buckets + col("shelf")
        return (
            DataFrame.unionByName(*replicated, allowMissingColumns=True)
            .withColumn("tile", tile)
            .drop("block", "shelf")
        )


def cooccurrence_scorer(
    interactions: DataFrame | Stored, times: str | None = None
) -> Scorer:
    """Build a scorer from the interactions' ``cooccurrence_weights``, without expanding oversized histories into pairs."""
    interactions = ensure_materialized(interactions)
    oversized, load = find_oversized_histories(interactions)
    return (
        _OversizedHistoryScorer(interactions, times, oversized)
        if oversized
        else Scorer.normalizing(cooccurrence(interactions, times, load))
    )


class _OversizedHistoryScorer(Scorer):
    """Co-occurrence scorer that stores an oversized history of n movies in n entries instead of n squared.

    Up to row normalization, such a history adds the same amount to a user's score for each of its movies: the sum of
    the user's ratings of those movies. It is therefore represented by one synthetic movie (``stand_in``), which each
    user rates with that sum.
    """

    def __init__(self, interactions: Stored, times: str | None, oversized: Stored):
        counts = interactions.frame.select(
            *RATING_KEY, (col(times) if times else lit(1)).cast("bigint").alias("times")
        )
        self._members = materialize(
            lookup_join(counts, oversized, ["user_id"]).drop("user_id")
        )

        lengths = self._members.frame.groupBy("stand_in").agg(
            F.sum("times").alias("length")
        )
        members = lookup_join(
            self._members.frame, self._members.derive(lengths), ["stand_in"]
        )
        synthetic_pairs = members.select(
            col("movie_id").alias("movie_a"),
            col("stand_in").alias("movie_b"),
            col("times").alias("pair_count"),
            (col("times") * col("length")).alias("pairs_stood_for"),
        )
        regular_pairs = cooccurrence(
            interactions.derive(
                lookup_join(counts, oversized, ["user_id"], "left_anti")
            ),
            "times",
        )
        matrix = regular_pairs.withColumn(
            "pairs_stood_for", col("pair_count")
        ).unionByName(synthetic_pairs)
        super().__init__(normalize_rows(matrix, total_of="pairs_stood_for"))

    def _prepare(
        self, ratings: DataFrame | Stored, fill: Column | float, *extra_columns: Column
    ) -> Stored:
        prepared = super()._prepare(ratings, fill, *extra_columns).frame
        user_columns = [
            name for name in prepared.columns if name not in ("movie_id", "rating")
        ]
        grouped = lookup_join(prepared, self._members, ["movie_id"]).groupBy(
            *user_columns, col("stand_in").alias("movie_id")
        )
        synthetic_rating = col("fill") + F.sum(
            col("times") * (col("rating") - col("fill"))
        )
        return materialize(
            prepared.unionByName(grouped.agg(synthetic_rating.alias("rating")))
        )
