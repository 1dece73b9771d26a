"""Calibrate neighbourhood scores into predicted ratings by blending them with user and movie means."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from tastegraph.models.base import TableModel
from tastegraph.operators.evaluation import predict_neighbour_offsets
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.scoring import cooccurrence_scorer
from tastegraph.sources.scratch import Stored, ensure_materialized
from tastegraph.sources.tables import create_small_dataframe

INTERCEPT = "intercept"
FEATURES = ("user_mean", "movie_mean", "neighbour_offset")

# Features are treated as collinear if a linear combination has variance below this fraction of their mean square.
SINGULARITY_TOLERANCE = 1e-12


def add_blend_features(pairs: DataFrame, train: DataFrame | Stored) -> DataFrame:
    """Add the ``FEATURES`` columns to distinct user-movie pairs, dropping users and movies not in the training set."""
    train = ensure_materialized(train)
    movie_means = train.frame.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    with_movie_mean = lookup_join(pairs, movie_means, ["movie_id"])
    return predict_neighbour_offsets(
        with_movie_mean, train, cooccurrence_scorer(train)
    ).select(*pairs.columns, *FEATURES)


@dataclass(frozen=True)
class Calibration(TableModel):
    """``terms`` has columns ``term``, ``coefficient`` (null if the fit is not unique) and ``examples`` (training row count)."""

    terms: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Regress ``rating`` on ``FEATURES`` by ordinary least squares, computing means and covariances in one pass."""
        columns = (*FEATURES, "rating")
        n_examples, means, covariances = examples.agg(
            count("*"),
            array(*map(avg, columns)),
            array(
                *(
                    array(*(covar_pop(feature, other) for other in columns))
                    for feature in FEATURES
                )
            ),
        ).first()
        coefficients = [None] * len(columns)
        if n_examples > len(FEATURES):
            means = np.array(means)
            covariances = np.array(covariances)
            feature_cov = covariances[:, :-1]
            target_cov = covariances[:, -1]
            if np.linalg.eigvalsh(feature_cov)[0] > SINGULARITY_TOLERANCE * (
                feature_cov.trace() + means[:-1] @ means[:-1]
            ):
                slopes = np.linalg.solve(feature_cov, target_cov)
                coefficients = [
                    float(means[-1] - means[:-1] @ slopes),
                    *slopes.tolist(),
                ]
        rows = [
            (term, coefficient, n_examples)
            for term, coefficient in zip((INTERCEPT, *FEATURES), coefficients)
        ]
        return cls(
            create_small_dataframe(
                examples.sparkSession,
                rows,
                "term string, coefficient double, examples bigint",
            )
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the output of ``add_blend_features``."""
        coefficients = {
            row.term: lit(row.coefficient).cast("double")
            for row in self.terms.take(len(FEATURES) + 1)
        }
        prediction = coefficients[INTERCEPT] + sum(
            coefficients[name] * col(name) for name in FEATURES
        )
        return features.withColumn("prediction", prediction)
