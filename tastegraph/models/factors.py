"""User and movie latent factors, trained with alternating least squares (ALS)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tastegraph.functions import kernels
from tastegraph.functions.numbers import hash_bucket, explode_buckets, unit_hash
from tastegraph.models.base import TableModel
from tastegraph.models.biases import BiasModel
from tastegraph.operators.groups import number_rows, top_k
from tastegraph.operators.joins import lookup_join, tiled_join
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.scoring import RECOMMENDATION_COLUMNS
from tastegraph.session import bind_to_session, create_isolated_session, task_count
from tastegraph.sources.scratch import (
    Stored,
    checkpoint_dataframe,
    materialize,
    ensure_materialized,
)

# Approximate number of ratings whose normal equations a task aggregates at once. Ids with more are sharded.
SHARD_RATINGS = 32_000
BLOCKS_PER_TASK = 2

# Every iteration creates new factor tables, so each may use only this fraction of the broadcast limit.
BROADCAST_SHARE = 1 / 16

# Maximum number of users and movies per tile when computing recommendations.
TILE_USERS = 20_000
TILE_MOVIES = 20_000


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two numeric array columns."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    partials = vectors.select("vector").mapInArrow(
        kernels.gram_parts, "place bigint, value double"
    )
    return (
        partials.groupBy("place")
        .sum("value")
        .toArrow()
        .sort_by("place")
        .column(1)
        .to_numpy()
        .reshape(rank, rank)
    )


def _random_init_vector(key: str, rank: int) -> Column:
    return array(
        *(
            (2 * unit_hash(key, lit(dim)) - 1) * math.sqrt(3 / rank)
            for dim in range(rank)
        )
    )


class _RatingBlocks:
    """Ratings keyed by user or by movie as ``(id, other, rating)``, hashed into evenly sized groups.

    Groups are assigned to blocks, which are partitioned once and never reshuffled. An iteration shuffles only factor
    vectors: each is sent once to every block that has a rating for it.
    """

    def __init__(
        self, ratings: Stored, key: str, other: str, rank: int, ratings_per_shard: int
    ):
        rows = ratings.frame.select(key, other, col("rating").cast("double")).toDF(
            "id", "other", "rating"
        )
        shard_counts = rows.groupBy("id").agg(
            ceil(count("*") / ratings_per_shard).alias("shards")
        )
        self._hot = materialize(shard_counts.filter(col("shards") > 1))
        self._caller = rows.sparkSession
        num_tasks = task_count(rows.sparkSession, ratings.rows * rank)
        num_groups = max(
            math.ceil(ratings.rows / ratings_per_shard), BLOCKS_PER_TASK * num_tasks
        )
        group = hash_bucket(num_groups, "id", hash_bucket(col("shards"), "other"))
        sharded = lookup_join(rows, self._hot, ["id"], "left").fillna(1, ["shards"])
        blocked = sharded.withColumns(
            {"group": group, "block": group % (BLOCKS_PER_TASK * num_tasks)}
        )
        # Adaptive query execution would lose the checkpoint's partitioning.
        fixed_partition_conf = {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_tasks,
        }
        blocked = bind_to_session(
            create_isolated_session(self._caller, fixed_partition_conf), blocked
        )
        self._rows = checkpoint_dataframe(
            blocked.repartition(num_tasks, "block").sortWithinPartitions(
                "block", "group"
            )
        )
        self._routes = materialize(
            bind_to_session(self._caller, self._rows)
            .select("other", "block")
            .distinct()
        )

    def meet(
        self,
        other_factors: Stored,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's ratings and the ``(other, vector)`` rows they reference."""
        routed = lookup_join(
            self._routes.frame,
            other_factors.renamed("other", "vector"),
            ["other"],
            share=BROADCAST_SHARE,
        )
        return self._with_blocks(routed, func, schema)

    def _with_blocks(
        self, vectors: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        by_block = bind_to_session(self._rows.sparkSession, vectors).groupBy("block")
        return self._rows.groupBy("block").cogroup(by_block).applyInArrow(func, schema)

    def solve(
        self, other_factors: Stored, rank: int, penalty: float, confidence: float | None
    ) -> Stored:
        """Solve for this side's ``(id, vector)`` rows with ``other_factors`` held fixed.

        The normal equations of a sharded id are summed across shards before solving.
        """
        gram = (
            np.zeros((rank, rank))
            if confidence is None
            else _gram_matrix(other_factors.frame, rank)
        )
        factor_schema = f"id {self._rows.schema['id'].dataType.simpleString()}, vector array<double>"

        def solve_unsharded_ids(block_ratings: pa.Table, vectors: pa.Table) -> pa.Table:
            tables = []
            for group in kernels.attach_vectors(block_ratings, vectors):
                equations = kernels.build_normal_equations(group, confidence)
                unsharded = equations.filter(pc.field("shards") == 1)
                sharded = equations.filter(pc.field("shards") > 1)
                tables += [
                    kernels.solve_equations(unsharded, gram, penalty),
                    sharded.drop_columns("shards"),
                ]
            return pa.concat_tables(tables, promote_options="default")

        def solve_merged_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for equations in batches:
                yield from kernels.solve_equations(
                    equations, gram, penalty
                ).to_batches()

        result = materialize(
            self.meet(
                other_factors,
                solve_unsharded_ids,
                f"{factor_schema}, sums array<double>",
            )
        )
        result = replace(result, frame=bind_to_session(self._caller, result.frame))
        if not self._hot.rows:
            return result.select("id", "vector")
        terms = result.frame.select("id", posexplode("sums").alias("place", "value"))
        totals = (
            terms.groupBy("id", "place")
            .agg(F.sum("value").alias("value"))
            .groupBy("id")
        )
        merged = totals.agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("sums")
        )
        unsharded = result.frame.filter(isnull("sums")).drop("sums")
        return materialize(
            unsharded.union(merged.mapInArrow(solve_merged_shards, factor_schema))
        )

    def can_keep_vectors(self, ratings: int, rank: int) -> bool:
        """Return whether no id is sharded and the other side's partial sums take at most one vector per rating."""
        return not self._hot.rows and self._routes.rows * (rank + 1) <= ratings

    def fit_others(
        self, rank: int, sweeps: int, penalty: float, confidence: float | None
    ) -> Stored:
        """Return the other side's ``(id, vector)`` rows after ``sweeps`` iterations from a random initialization.

        This side's vectors stay local to their tasks: each block solves for its own ids and immediately aggregates
        their contributions to the other side's normal equations. Only those partial sums are shuffled, along with a
        null-id row holding the block's partial Gram matrix.
        """
        id_field = f"id {self._rows.schema['other'].dataType.simpleString()}"
        num_groups = task_count(self._caller, self._routes.rows * rank * rank)

        def build_partial_sums(fitted: list[tuple[pa.Table, pa.Table]]) -> pa.Table:
            gram = next(kernels.gram_parts(factors for _, factors in fitted))[
                "value"
            ].to_numpy()
            tables = kernels.build_other_side_equations(fitted, confidence), pa.table(
                {"sums": [gram]}
            )
            return pa.concat_tables(tables, promote_options="default")

        def solve_other_side(partials: DataFrame) -> Stored:
            def solve_group(rows: pa.Table) -> pa.Table:
                sums = kernels.sum_partial_equations(rows.filter(rows["id"].is_valid()))
                gram = kernels.sum_partial_equations(rows.filter(rows["id"].is_null()))[
                    "sums"
                ][0].values.to_numpy()
                return kernels.solve_equations(
                    sums, gram.reshape(rank, rank) * (confidence is not None), penalty
                )

            all_groups = sequence(lit(0), lit(num_groups - 1))
            group = explode(
                when(isnull("id"), all_groups).otherwise(
                    array(hash_bucket(num_groups, "id"))
                )
            )
            grouped = (
                partials.withColumn("group", group)
                .repartitionById(num_groups, "group")
                .groupBy("group")
            )
            result = materialize(
                grouped.applyInArrow(solve_group, f"{id_field}, vector array<double>")
            )
            return replace(result, frame=bind_to_session(self._caller, result.frame))

        def fit_blocks(other_factors: Stored) -> DataFrame:
            gram = (
                np.zeros((rank, rank))
                if confidence is None
                else _gram_matrix(other_factors.frame, rank)
            )

            def fit_group(group: pa.Table) -> tuple[pa.Table, pa.Table]:
                factors = kernels.solve_equations(
                    kernels.build_normal_equations(group, confidence), gram, penalty
                )
                return group.drop_columns("vector"), factors

            return self.meet(
                other_factors,
                lambda rows, vectors: build_partial_sums(
                    [*map(fit_group, kernels.attach_vectors(rows, vectors))]
                ),
                schema,
            )

        schema = f"{id_field}, sums array<double>"
        ids = self._rows.select("id", "block").distinct()
        initial_factors = materialize(ids).frame.withColumn(
            "vector", _random_init_vector("id", rank)
        )
        other_factors = solve_other_side(
            self._with_blocks(
                initial_factors,
                lambda rows, factors: build_partial_sums([(rows, factors)]),
                schema,
            )
        )
        for _ in range(sweeps - 1):
            other_factors = solve_other_side(fit_blocks(other_factors))
        return other_factors


def factorize(
    ratings: DataFrame | Stored,
    rank: int,
    sweeps: int,
    penalty: float,
    confidence: float | None = None,
    ratings_per_shard: int = SHARD_RATINGS,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``(user_id, vector)`` and ``(movie_id, vector)`` factors with ALS, regularized by ``penalty`` per rating.

    Without ``confidence``, the dot products fit the explicit ratings. With it, they fit implicit feedback: 1 for rated
    pairs, with weight ``1 + confidence * rating``, and 0 for all other pairs, with weight 1.

    To handle skew, the ratings of very active users and very popular movies are sharded across tasks. Normal equations
    are additive, so the result does not depend on ``ratings_per_shard``.
    """
    if sweeps < 1 or penalty <= 0:
        raise ValueError("a fit needs at least one sweep and a positive penalty")
    ratings = ensure_materialized(ratings.select(*RATING_KEY, "rating"))
    if not ratings.rows:
        return tuple(
            ratings.frame.select(key, array(lit(0.0)).alias("vector"))
            for key in RATING_KEY
        )
    by_user = _RatingBlocks(ratings, *RATING_KEY, rank, ratings_per_shard)
    if by_user.can_keep_vectors(ratings.rows, rank):
        movie_factors = by_user.fit_others(rank, sweeps, penalty, confidence)
        user_factors = by_user.solve(movie_factors, rank, penalty, confidence)
    else:
        by_movie = _RatingBlocks(ratings, *RATING_KEY[::-1], rank, ratings_per_shard)
        user_factors = materialize(
            ratings.frame.select("user_id")
            .distinct()
            .withColumn("vector", _random_init_vector("user_id", rank))
        )
        for _ in range(sweeps):
            movie_factors = by_movie.solve(user_factors, rank, penalty, confidence)
            user_factors = by_user.solve(movie_factors, rank, penalty, confidence)
    return user_factors.frame.toDF("user_id", "vector"), movie_factors.frame.toDF(
        "movie_id", "vector"
    )


@dataclass(frozen=True)
class RatingFactors(TableModel):
    """Predicts ratings as a ``BiasModel`` baseline plus the dot product of the user and movie factors."""

    biases: DataFrame
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        sweeps: int = 8,
        penalty: float = 0.18,
        bias_penalty: float = 3.0,
    ) -> Self:
        """Fit the biases, then factorize the residuals."""
        baseline = BiasModel(
            materialize(
                BiasModel.fit(ratings, bias_penalty, tolerance=None).biases
            ).frame
        )
        residuals = baseline.predict(ratings).withColumn(
            "rating", col("rating") - col("prediction")
        )
        return cls(baseline.biases, *factorize(residuals, rank, sweeps, penalty))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to rows with a ``user_id`` and a ``movie_id``. Unknown ids fall back to the biases."""
        joined = BiasModel(self.biases).predict(pairs)
        joined = lookup_join(
            joined,
            self.users.toDF("user_id", "user_vector"),
            ["user_id"],
            "left",
            BROADCAST_SHARE,
        )
        joined = lookup_join(
            joined,
            self.movies.toDF("movie_id", "movie_vector"),
            ["movie_id"],
            "left",
            BROADCAST_SHARE,
        )
        interaction = coalesce(dot("user_vector", "movie_vector"), lit(0.0))
        return joined.select(
            *pairs.columns, (col("prediction") + interaction).alias("prediction")
        )


@dataclass(frozen=True)
class ImplicitFactors(TableModel):
    """Implicit-feedback factors that score how likely a user is to rate a movie (Hu, Koren and Volinsky, 2008)."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Stored,
        rank: int = 16,
        sweeps: int = 8,
        penalty: float = 1.0,
        confidence: float = 10.0,
    ) -> Self:
        """Fit on user-movie interactions. Rated pairs have weight ``1 + confidence`` and unrated pairs weight 1."""
        binary_ratings = interactions.select(*RATING_KEY, lit(1.0).alias("rating"))
        return cls(*factorize(binary_ratings, rank, sweeps, penalty, confidence))

    def recommend(
        self, seen: DataFrame, k: int = 10, tile_movies: int = TILE_MOVIES
    ) -> DataFrame:
        """Return each user's exact top ``k`` movies not in ``seen``, as ``(user_id, position, movie_id, score)``.

        Movies are bucketed by descending vector norm (the ``shelf`` column). Every user is scored against the first
        bucket, and then only against buckets whose maximum norm could still reach the user's ``k``-th score.
        """
        with_norms = self.movies.withColumn("length", sqrt(dot("vector", "vector")))
        ranked = number_rows(with_norms, [], [desc("length"), "movie_id"])
        bucket = floor((col("position") - 1) / tile_movies).cast("int").alias("shelf")
        bucketed_movies = materialize(
            ranked.select("movie_id", "vector", "length", bucket)
        )
        bucketed_seen = lookup_join(
            seen.select(*RATING_KEY),
            bucketed_movies.select("movie_id", "shelf"),
            ["movie_id"],
        )
        seen_sets = bucketed_seen.groupBy("user_id", "shelf").agg(
            collect_set("movie_id").alias("seen")
        )

        candidates = _best_on_shelves(
            self.users.withColumn("shelf", lit(0)),
            seen_sets,
            bucketed_movies,
            k,
            tile_movies,
        )
        if bucketed_movies.rows > tile_movies:
            candidates = materialize(candidates).frame
            thresholds = candidates.groupBy("user_id").agg(
                when(count("*") == k, F.min("score")).alias("to_beat")
            )
            max_norms = (
                bucketed_movies.frame.filter(col("shelf") > 0)
                .groupBy("shelf")
                .agg(F.max("length").alias("length"))
            )
            norms = lit(max_norms.toArrow()["length"].to_numpy())
            # Pad the upper bound so that floating-point rounding cannot prune a tie.
            users = self.users.withColumn(
                "reach", sqrt(dot("vector", "vector")) * (1 + 1e-9)
            )
            unpruned_norms = F.filter(
                norms,
                lambda norm: ~(norm * col("reach") < col("to_beat")).eqNullSafe(True),
            )
            remaining_buckets = explode(
                transform(unpruned_norms, lambda _, index: index + 1)
            ).alias("shelf")
            user_buckets = users.join(thresholds, "user_id", "left").select(
                "user_id", "vector", remaining_buckets
            )
            candidates = candidates.union(
                _best_on_shelves(
                    user_buckets, seen_sets, bucketed_movies, k, tile_movies
                )
            )
        return top_k(candidates, ["user_id"], [desc("score"), "movie_id"], k).select(
            *RECOMMENDATION_COLUMNS
        )


def _best_on_shelves(
    visits: DataFrame, seen: DataFrame, shelved: Stored, k: int, tile_movies: int
) -> DataFrame:
    """Return the top ``k`` unseen movies per ``(user_id, vector, shelf)`` row, using block matrix multiplication."""
    visits = visits.join(seen, ["user_id", "shelf"], "left")
    visits = materialize(visits.withColumn("seen", coalesce("seen", array())))
    num_tasks = task_count(
        seen.sparkSession, visits.rows * min(shelved.rows, tile_movies)
    )
    users_per_block = max(1, min(TILE_USERS, visits.rows / (4 * num_tasks)))
    block_counts = materialize(
        visits.frame.groupBy("shelf").agg(
            ceil(count("*") / users_per_block).alias("blocks")
        )
    )
    users = lookup_join(visits.frame, block_counts, ["shelf"]).withColumn(
        "block", hash_bucket(col("blocks"), "user_id")
    )
    blocks = block_counts.frame.select(
        "shelf", explode_buckets(col("blocks")).alias("block")
    )
    movies = tiled_join(shelved.frame, blocks, ["shelf"])

    left, right = (
        df.repartition(num_tasks, "block", "shelf").groupBy("block", "shelf")
        for df in (users, movies)
    )
    schema = StructType([users.schema["user_id"], movies.schema["movie_id"]]).add(
        "score", "double"
    )
    return left.cogroup(right).applyInArrow(
        lambda user_block, movie_bucket: kernels.top_k_dot_products(
            user_block, movie_bucket, k
        ),
        schema,
    )
