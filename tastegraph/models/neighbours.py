"""Item-item neighbourhood models with co-occurrence, top-k pruned or ridge regression weights."""

from dataclasses import dataclass
from typing import Self

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from tastegraph.functions import kernels
from tastegraph.models.base import TableModel
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    cooccurrence_weights,
    nearest_neighbours,
)
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.scoring import Scorer
from tastegraph.operators.similarity import dot_products
from tastegraph.sources.scratch import Stored, materialize


@dataclass(frozen=True)
class NeighbourModel(TableModel):
    """Item-item model. ``weights`` has ``movie_a`` (the candidate), ``movie_b`` (the rated movie) and ``weight``."""

    weights: DataFrame

    @classmethod
    def counted(cls, ratings: DataFrame | Stored, times: str | None = None) -> Self:
        """Build a model from row-normalized co-occurrence counts."""
        return cls(cooccurrence_weights(ratings, times))

    @classmethod
    def pruned(cls, ratings: DataFrame | Stored, num_neighbours: int = 50) -> Self:
        """Keep each movie's top ``num_neighbours`` co-occurrence weights, without renormalizing them."""
        return cls(
            nearest_neighbours(
                cooccurrence_weights(ratings), desc("pair_count"), num_neighbours
            ).drop("position")
        )

    @classmethod
    def learned(
        cls,
        ratings: DataFrame | Stored,
        num_neighbours: int = 20,
        penalty: float = 100.0,
    ) -> Self:
        """Fit a ridge regression of each movie's ratings on the ``num_neighbours`` movies with the most co-raters.

        Missing ratings count as 0, so every entry of the normal equations is a dot product of two movies. Each movie's
        equations are looked up from those products, and their size is independent of the number of users.
        """
        pair_products = materialize(dot_products(ratings))
        nearest = nearest_neighbours(
            pair_products.frame, desc("co_raters"), num_neighbours
        )
        neighbour_list = sort_array(
            collect_list(struct("movie_b", "co_raters", "dot"))
        ).alias("nearest")
        movies = materialize(
            nearest.groupBy(col("movie_a").alias("target")).agg(neighbour_list)
        ).frame

        ids = col("nearest.movie_b")
        rows = movies.select(
            "target", ids.alias("ids"), posexplode(ids).alias("row", "movie_a")
        )
        entries = rows.select("*", posexplode("ids").alias("column", "movie_b")).where(
            col("row") <= col("column")
        )
        upper = entries.select(
            "target",
            *PAIR_KEY,
            (col("row") * size("ids") + col("column")).alias("cell")
        )
        grams = (
            lookup_join(upper, pair_products, PAIR_KEY)
            .groupBy("target")
            .agg(collect_list(struct("cell", "dot")).alias("gram"))
        )

        @pandas_udf("array<double>")
        def solve(
            indices: pd.Series, products: pd.Series, targets: pd.Series
        ) -> pd.Series:
            return pd.Series(
                [
                    kernels.solve_ridge(*system, penalty)
                    for system in zip(indices, products, targets)
                ]
            )

        solved = movies.join(grams, "target").withColumn(
            "weight", solve("gram.cell", "gram.dot", "nearest.dot")
        )
        weights = solved.select(
            col("target").alias("movie_a"), inline(arrays_zip("nearest", "weight"))
        )
        return cls(
            weights.select("movie_a", "nearest.movie_b", "nearest.co_raters", "weight")
        )

    def scorer(self) -> Scorer:
        """Return a ``Scorer`` that scores and recommends movies using these weights."""
        return Scorer(self.weights)
