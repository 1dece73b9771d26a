"""Dense rating and score matrices, with one row per user and movie."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    struct,
)

from tastegraph.functions.numbers import hash_bucket, explode_buckets
from tastegraph.operators.co_raters import choose_cooccurrence_scorer
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import RATING_KEY, filter_by_users, with_user_mean
from tastegraph.operators.scoring import Scorer
from tastegraph.session import task_count
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# Approximate number of movies per hash bucket.
SHELF_SIZE = 1024


def fill_ratings(
    ratings: DataFrame | Stored, users: DataFrame | None = None
) -> DataFrame:
    """Return the dense matrix for all or selected ``users``, with an ``observed`` flag and zero- and mean-filled ratings.

    Only the observed ratings and one row per user and bucket are shuffled. The missing cells are generated in the
    final stage and go directly to the output.
    """
    ratings = ensure_materialized(ratings)
    user_ratings = filter_by_users(ratings, users).frame
    means = materialize(
        user_ratings.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    )
    movies = materialize(ratings.frame.select("movie_id").distinct())
    num_buckets = max(1, math.ceil(movies.rows / SHELF_SIZE))
    bucket = hash_bucket(num_buckets, "movie_id").alias("shelf")
    movie_buckets = movies.derive(
        movies.frame.groupBy(bucket).agg(collect_list("movie_id").alias("on_shelf"))
    )

    user_buckets = means.frame.withColumn("shelf", explode_buckets(num_buckets))
    observed = user_ratings.select(
        "user_id", bucket, struct("movie_id", "rating").alias("cell")
    )
    bucketed = (
        user_buckets.unionByName(observed, allowMissingColumns=True)
        .repartition(
            task_count(user_ratings.sparkSession, means.rows * movies.rows),
            "user_id",
            "shelf",
        )
        .groupBy("user_id", "shelf")
        .agg(F.max("user_mean").alias("user_mean"), collect_list("cell").alias("cells"))
    )
    # Rated movies come first, so they align with their ratings and the rest of the bucket is padded with nulls.
    aligned = inline(
        arrays_zip(array_union("cells.movie_id", "on_shelf"), "cells.rating")
    )
    cells = lookup_join(bucketed, movie_buckets, ["shelf"]).select(
        "user_id", "user_mean", aligned.alias("movie_id", "rating")
    )
    return cells.select(
        *RATING_KEY,
        isnotnull("rating").alias("observed"),
        coalesce("rating", lit(0.0)).alias("zero_filled"),
        coalesce("rating", "user_mean").alias("mean_filled"),
    )


def mean_filled_scores(
    ratings: DataFrame | Stored, users: DataFrame | None = None
) -> DataFrame:
    """Score every movie for all or selected ``users``, imputing missing ratings with the user's mean.

    The dense matrix is never multiplied: weight rows sum to 1, so only observed ratings shift a score from the mean.
    """
    ratings = ensure_materialized(ratings)
    query_ratings = filter_by_users(ratings, users)
    scorer = choose_cooccurrence_scorer(ratings, query_ratings)
    score_args = (with_user_mean(query_ratings), col("user_mean"))
    if isinstance(scorer, Scorer):
        return scorer.scores_of_all(*score_args)
    cells = fill_ratings(ratings, users).join(
        scorer.scores(*score_args), list(RATING_KEY), "left"
    )
    return cells.select(*RATING_KEY, coalesce("score", "mean_filled").alias("score"))
