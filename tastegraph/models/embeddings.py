"""Movie embeddings learned from windowed co-occurrence in users' rating histories."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    transform,
    when,
)

from tastegraph.models.base import TableModel
from tastegraph.models.factors import dot, factorize
from tastegraph.operators.cooccurrence import PAIR_KEY, mirror
from tastegraph.operators.groups import number_rows
from tastegraph.operators.ratings import RATING_KEY, count_raters, filter_valid_rows
from tastegraph.sources.scratch import materialize


def count_windowed_cooccurrences(histories: DataFrame, window_size: int) -> DataFrame:
    """Return symmetric ``(movie_a, movie_b, closeness)``, summing 1/d over co-occurrences at distance d <= ``window_size``."""
    distance = explode(sequence(lit(1), lit(window_size))).alias("distance")
    earlier = histories.select(
        "user_id", "position", col("movie_id").alias("movie_a"), distance
    )
    later = histories.select("user_id", "position", col("movie_id").alias("movie_b"))
    pairs = earlier.withColumn("position", col("position") + col("distance")).join(
        later, ["user_id", "position"]
    )
    upper_triangle = pairs.groupBy(
        least(*PAIR_KEY).alias("movie_a"), greatest(*PAIR_KEY).alias("movie_b")
    )
    return mirror(upper_triangle.agg(F.sum(1 / col("distance")).alias("closeness")))


@dataclass(frozen=True)
class MovieEmbeddings(TableModel):
    """``vectors`` has ``movie_id``, ``raters`` and an L2-normalized ``embedding``, so dot products are cosine similarities."""

    vectors: DataFrame

    @classmethod
    def fit(
        cls,
        rating_log: DataFrame,
        embedding_dim: int = 16,
        window_size: int = 5,
        iterations: int = 8,
    ) -> Self:
        """Factorize the co-occurrence matrix of movies rated within ``window_size`` positions of each other.

        Histories are ordered by first rating, using event time and falling back to ingestion time. The cost is linear
        in history length. A movie with no co-occurrences has no training signal and gets a zero vector.
        """
        first_rated_at = F.min(coalesce("rated_at", "received_at")).alias("moment")
        first_ratings = (
            filter_valid_rows(rating_log)
            .groupBy(*RATING_KEY)
            .agg(first_rated_at, F.min("rating_id").alias("rating_id"))
        )
        numbered = number_rows(first_ratings, ["user_id"], ["moment", "rating_id"])
        histories = materialize(numbered.select(*RATING_KEY, "position")).frame

        # The context movie acts as the user. Log scaling keeps popular movies from dominating the fit.
        cooccurrences = (
            count_windowed_cooccurrences(histories, window_size)
            .select(*PAIR_KEY, log1p("closeness"))
            .toDF(*RATING_KEY, "rating")
        )
        _, vectors = factorize(
            cooccurrences, embedding_dim, iterations, penalty=1.0, confidence=20.0
        )
        with_norm = vectors.withColumn("length", sqrt(dot("vector", "vector")))
        unit_vector = when(
            col("length") > 0, transform("vector", lambda value: value / col("length"))
        )
        embedding = unit_vector.otherwise(array_repeat(lit(0.0), embedding_dim)).alias(
            "embedding"
        )
        return cls(
            count_raters(histories)
            .join(with_norm, "movie_id", "left")
            .select("movie_id", "raters", embedding)
        )
