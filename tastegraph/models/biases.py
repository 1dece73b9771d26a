"""Baseline rating predictor: the global mean plus a user bias and a movie bias."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.models.base import TableModel
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.propagation import Propagation, propagation
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.sources.scratch import materialize

SWEEPS_PER_CHECK = 3


@dataclass(frozen=True)
class BiasModel(TableModel):
    """``biases`` has columns ``kind`` (``global``, ``user`` or ``movie``), ``id`` (string), ``rating_count`` and ``bias``."""

    biases: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, penalty: float = 10.0, tolerance: float | None = 0.004
    ) -> Self:
        """Fit the biases by least squares with L2 regularization of strength ``penalty``.

        Alternates between movie and user biases until each is provably within ``tolerance`` of the optimum: the
        system is diagonally dominant by ``penalty``, so the error is bounded by the largest residual divided by it.
        If ``tolerance`` is ``None``, runs ``SWEEPS_PER_CHECK`` iterations, which is enough for prediction.
        """
        if penalty <= 0 or (tolerance is not None and tolerance <= 0):
            raise ValueError("penalty and tolerance must be positive")
        train = materialize(ratings.select(*RATING_KEY, "rating"), mean=avg("rating"))
        centered = train.frame.withColumn(
            "rating", col("rating") - (train.totals["mean"] or 0.0)
        )
        rating_count = count("*").alias("rating_count")
        optimal_bias = (
            F.sum(col("rating") - col("bias")) / (count("*") + penalty)
        ).alias("bias")

        def solve_biases(propagator: Propagation, fixed_biases: DataFrame) -> DataFrame:
            return (
                propagator.send(fixed_biases)
                .groupBy(col("dst").alias("id"))
                .agg(rating_count, optimal_bias)
            )

        user_biases = (
            centered.withColumn("bias", lit(0.0))
            .groupBy(col("user_id").alias("id"))
            .agg(rating_count, optimal_bias)
        )
        max_residual = F.max(
            (col("rating_count") + penalty) * F.abs(col("bias") - col("before"))
        )
        with (
            propagation(centered.toDF("src", "dst", "rating")) as user_to_movie,
            propagation(centered.toDF("dst", "src", "rating")) as movie_to_user,
        ):
            while True:
                for _ in range(SWEEPS_PER_CHECK):
                    prev_user_biases = movie_to_user.settle(user_biases)
                    movie_biases = user_to_movie.settle(
                        solve_biases(user_to_movie, prev_user_biases)
                    )
                    user_biases = solve_biases(movie_to_user, movie_biases)
                with_previous = user_biases.join(
                    prev_user_biases.select("id", col("bias").alias("before")), "id"
                )
                user_biases, metrics = movie_to_user.checkpoint(
                    with_previous, residual=max_residual
                )
                if (
                    tolerance is None
                    or (metrics["residual"] or 0.0) <= tolerance * penalty
                ):
                    break

        def add_kind(kind: str, biases: DataFrame) -> DataFrame:
            return biases.select(
                lit(kind).alias("kind"),
                col("id").cast("string"),
                "rating_count",
                "bias",
            )

        global_bias = train.frame.groupBy(lit("").alias("id")).agg(
            rating_count, avg("rating").alias("bias")
        )
        return cls(
            add_kind("global", global_bias)
            .union(add_kind("user", user_biases))
            .union(add_kind("movie", movie_biases))
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows with a ``user_id`` and a ``movie_id``. Unseen ids get zero bias."""
        biases = materialize(
            self.biases, mean=F.max(when(col("kind") == "global", col("bias")))
        )
        joined, dtypes = pairs, dict(pairs.dtypes)
        for kind in ("user", "movie"):
            join_key = col("id").try_cast(dtypes[f"{kind}_id"]).alias(f"{kind}_id")
            bias_lookup = biases.frame.filter(col("kind") == kind).select(
                join_key, col("bias").alias(f"{kind}_bias")
            )
            joined = lookup_join(
                joined, biases.derive(bias_lookup), [f"{kind}_id"], "left"
            )
        prediction = (
            lit(biases.totals["mean"])
            + coalesce_zero("user_bias")
            + coalesce_zero("movie_bias")
        )
        return joined.select(*pairs.columns, prediction.alias("prediction"))
