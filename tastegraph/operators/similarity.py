"""Item-item similarity between movie rating vectors over all users, treating missing ratings as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from tastegraph.functions.numbers import desc_by_rounded_score
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    alias_pair_side,
    item_pairs,
    mirror,
    nearest_neighbours,
    with_movie_columns,
)
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.scoring import Scorer
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized


def _sums_over_common_raters() -> list[Column]:
    return [
        count("*").alias("co_raters"),
        F.sum(col("rating_a") * col("rating_b")).alias("dot"),
    ]


def dot_products(ratings: DataFrame | Stored) -> DataFrame:
    """Return ``(movie_a, movie_b, co_raters, dot)`` for all pairs with a common rater, including self-pairs."""
    return mirror(
        item_pairs(ratings.select(*RATING_KEY, "rating"))
        .groupBy(*PAIR_KEY)
        .agg(*_sums_over_common_raters())
    )


def squared_norms(ratings: DataFrame) -> DataFrame:
    """Return the sum of each movie's squared ratings as ``(movie_id, squares)``."""
    return ratings.groupBy("movie_id").agg(
        F.sum(col("rating") * col("rating")).alias("squares")
    )


def item_cosine(ratings: DataFrame | Stored) -> DataFrame:
    """Compute cosine similarity as ``(movie_a, movie_b, co_raters, similarity)``.

    The similarity is null if either movie's ratings are all 0.
    """
    ratings = ensure_materialized(ratings)
    pairs = with_movie_columns(
        dot_products(ratings), ratings.derive(squared_norms(ratings.frame))
    )
    cosine = try_divide("dot", sqrt(col("squares_a") * col("squares_b")))
    return pairs.select(*PAIR_KEY, "co_raters", cosine.alias("similarity"))


def cosine_scorer(similarities: DataFrame) -> Scorer:
    """Build a scorer from the positive cosine similarities, normalized to sum to 1 for each ``movie_a``."""
    return Scorer.normalizing(similarities.filter(col("similarity") > 0), "similarity")


def _moments(ratings: DataFrame, users: float) -> DataFrame:
    """Compute each movie's ``raters``, ``total`` and ``spread`` (n^2 times the variance, or null for zero variance)."""
    total = F.sum("rating")
    scaled_variance = users * F.sum(col("rating") * col("rating")) - total * total
    # Floating-point error can give a constant vector a tiny variance, so detect constant vectors from their values.
    is_constant = (F.min("rating") == F.max("rating")) & (count("*") == users)
    return ratings.groupBy("movie_id").agg(
        count("*").alias("raters"),
        total.alias("total"),
        when(~is_constant & (scaled_variance > 0), scaled_variance).alias("spread"),
    )


def _count_users(ratings: DataFrame) -> float:
    return float(ratings.select("user_id").distinct().count())


def _correlation(users: float) -> Column:
    scaled_covariance = users * col("dot") - col("total_a") * col("total_b")
    return (scaled_covariance / sqrt(col("spread_a") * col("spread_b"))).alias(
        "correlation"
    )


def item_covariance(ratings: DataFrame | Stored) -> DataFrame:
    """Return ``(movie_a, movie_b, covariance, correlation)`` for all pairs with a common rater.

    The sample covariance is null if there is only one user. The Pearson correlation is null if either vector is constant.
    """
    ratings = ensure_materialized(ratings)
    num_users = _count_users(ratings.frame)
    pairs = with_movie_columns(
        dot_products(ratings), _moments(ratings.frame, num_users)
    )
    covariance = try_divide(
        col("dot") - col("total_a") * col("total_b") / num_users, lit(num_users - 1)
    )
    return pairs.select(
        *PAIR_KEY, covariance.alias("covariance"), _correlation(num_users)
    )


def correlations_with(
    ratings: DataFrame | Stored, anchor_id: str | None = None
) -> DataFrame:
    """Correlate every movie with an anchor movie, returning ``(movie_id, anchor_id, co_raters, correlation)``.

    Movies with no rater in common with the anchor are included. The anchor defaults to the movie with the most raters.
    The result is empty if the anchor has no ratings.
    """
    ratings = ensure_materialized(ratings).frame.select(*RATING_KEY, "rating")
    num_users = _count_users(ratings)
    moments = materialize(_moments(ratings, num_users)).frame
    candidates = (
        moments if anchor_id is None else moments.filter(col("movie_id") == anchor_id)
    )
    ranked = alias_pair_side(candidates.orderBy(desc("raters"), "movie_id"), "a")
    anchor_row = ranked.first()
    anchor_cols = {
        name: lit(anchor_row[name] if anchor_row else None).cast(dtype)
        for name, dtype in ranked.dtypes
    }

    anchor_ratings = alias_pair_side(
        ratings.filter(col("movie_id") == anchor_cols["movie_a"]).drop("movie_id"), "a"
    )
    co_ratings = lookup_join(alias_pair_side(ratings, "b"), anchor_ratings, ["user_id"])
    pair_stats = co_ratings.groupBy("movie_b").agg(*_sums_over_common_raters())
    movies = (
        alias_pair_side(moments, "b")
        .join(pair_stats, "movie_b", "left")
        .fillna(0, ["co_raters", "dot"])
        .withColumns(anchor_cols)
    )
    return movies.filter(isnotnull("movie_a")).select(
        col("movie_b").alias("movie_id"),
        col("movie_a").alias("anchor_id"),
        "co_raters",
        _correlation(num_users),
    )


def similar_movies(
    ratings: DataFrame | Stored, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by positive cosine similarity, with titles where available."""
    similarities = item_cosine(ratings).filter(col("similarity") > 0)
    neighbours = nearest_neighbours(
        similarities, desc_by_rounded_score("similarity"), k
    )
    with_titles = lookup_join(
        materialize(neighbours).frame,
        alias_pair_side(movies.select("movie_id", "title"), "b"),
        ["movie_b"],
        "left",
    )
    return with_titles.select(
        col("movie_a").alias("movie_id"),
        "position",
        col("movie_b").alias("neighbour_id"),
        col("title_b").alias("neighbour_title"),
        "similarity",
    )
