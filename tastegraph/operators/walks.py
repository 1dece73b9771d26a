"""Recommendations from a short random walk over the co-occurrence weights, restarting at the user's rated movies.

A walk reaches most of the catalogue within a few steps. If the weights can be broadcast, it runs inside a single task.
Otherwise, walking from every user would produce a user-by-movie table, so the top k are found in reverse:

1. Walks are reversible: a walk from a movie gives every user's exact score for it. Running these for a shortlist of
   likely candidates gives each user a score threshold.
2. Each user's walk is pushed forward one step, keeping only the large probabilities. By the Cauchy-Schwarz inequality,
   the residual contributes at most its norm times the movie's norm (``pull``) to that movie's score.
3. Reverse walks are run for the movies that can still enter the top k. If a few users prevent many movies from being
   pruned, those users get forward walks instead. There are never more walks than movies, and usually far fewer.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
)

from tastegraph.functions.numbers import ORDER_DIGITS, coalesce_zero
from tastegraph.operators.co_raters import try_co_rater_scorer
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    cooccurrence,
    nearest_neighbours,
    normalize_rows,
    with_movie_columns,
)
from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import RATING_KEY, filter_by_users
from tastegraph.operators.scoring import RECOMMENDATION_COLUMNS, Scorer, top_k_per_user
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# Each entry dropped by a forward push may contribute up to this fraction of the score threshold.
SLACK = 0.1

# Movie norms are bucketed on a log2 scale with this resolution, and clamped to this many doublings from 1.
BUCKETS_PER_DOUBLING = 8
MAX_DOUBLINGS = 64


def _to_log_level(norm: Column) -> Column:
    clamped = least(greatest(norm, lit(2.0**-MAX_DOUBLINGS)), lit(2.0**MAX_DOUBLINGS))
    return floor(BUCKETS_PER_DOUBLING * log2(clamped)).alias("level")


def _find_min_cost_level(movies: DataFrame, users: DataFrame) -> tuple[int, int, int]:
    """Return the level that needs the fewest walks, and the walk counts for movies at or above it and users below it."""
    movie_counts, user_counts = (
        dict(df.groupBy("level").count().collect()) for df in (movies, users)
    )

    def count_walks(min_level: int) -> tuple[int, int]:
        num_movie_walks = sum(
            count for level, count in movie_counts.items() if level >= min_level
        )
        max_remaining_level = max(
            (level for level in movie_counts if level < min_level), default=-math.inf
        )
        return num_movie_walks, sum(
            count
            for level, count in user_counts.items()
            if level <= max_remaining_level
        )

    min_level = min(
        [-BUCKETS_PER_DOUBLING * MAX_DOUBLINGS, *(level + 1 for level in movie_counts)],
        key=lambda cutoff: sum(count_walks(cutoff)),
    )
    return min_level, *count_walks(min_level)


def _transpose_weights(weights: DataFrame) -> DataFrame:
    """Transpose the weights, since a walk step scatters along a movie's row while scoring gathers along it."""
    return weights.select("movie_b", "movie_a", "weight").toDF(*PAIR_KEY, "weight")


class _TiledWalkSearch:
    """Top-k random walk search over ``weights`` that are scored in tiles."""

    def __init__(self, weights: DataFrame, k: int, steps: int, restart: float):
        self.weights = weights
        self.k = k
        self.steps = steps
        self.restart = restart
        self.after_one_step = (1 - restart) * (restart if steps > 1 else 1)
        norm = sqrt(F.sum(col("weight") * col("pair_count"))).alias("pull")
        movies = weights.groupBy(col("movie_b").alias("movie_id")).agg(
            F.sum("pair_count").alias("total"), norm
        )
        self.movies = materialize(movies)
        masses = self.movies.select(
            col("movie_id").alias("movie_a"), col("total").cast("double").alias("mass")
        )
        self.step = Scorer(
            lookup_join(_transpose_weights(weights), masses, ["movie_a"]),
            with_masses=True,
        )

    def walk(self, seeds: DataFrame) -> DataFrame:
        """Return ``(user_id, movie_id, score, rating)`` for every movie reached. ``rating`` is null except for seeds."""
        distribution = seeds = materialize(seeds)
        for _ in range(self.steps):
            scores = self.step.scores(distribution).join(
                seeds.frame, list(RATING_KEY), "left"
            )
            probability = (1 - self.restart) * col(
                "score"
            ) + self.restart * coalesce_zero("rating")
            scores = scores.withColumn("score", probability)
            distribution = scores.select(*RATING_KEY, col("score").alias("rating"))
        return scores

    def best_among(self, movies: DataFrame, seeds: DataFrame | Stored) -> DataFrame:
        """Return each user's exact top k among ``movies``, using reverse walks rescaled by the ratio of row totals."""
        movie_walks = self.walk(
            movies.select(
                col("movie_id").alias("user_id"), "movie_id", lit(1.0).alias("rating")
            )
        )
        pair_scores = with_movie_columns(
            movie_walks.select(*RATING_KEY, "score").toDF(*PAIR_KEY, "score"),
            self.movies,
        )
        reversed_weights = pair_scores.withColumn(
            "weight", col("score") * col("total_a") / col("total_b")
        )
        return Scorer(reversed_weights).recommend(seeds, self.k)

    def shortlist(self) -> Stored:
        """Return about ``k * sqrt(catalogue size)`` movies that are most often among the likeliest next steps."""
        neighbours = nearest_neighbours(self.weights, desc("pair_count"), 2 * self.k)
        votes = neighbours.groupBy(col("movie_b").alias("movie_id")).agg(
            F.sum("pair_count").alias("votes")
        )
        top_movies = top_k(
            votes,
            [],
            [desc("votes"), "movie_id"],
            self.k * (math.isqrt(self.movies.rows) + 1),
        )
        return materialize(top_movies.select("movie_id"))

    def weakest_rivals(
        self, seeds: Stored, recommendations: DataFrame, candidates: Stored
    ) -> DataFrame:
        """Return ``(user_id, level)``: the norm level below which no candidate movie can enter the user's top k."""
        # Subtract a tolerance so that rounding cannot hide a tie.
        threshold = (col("score") - 2 * 10.0**-ORDER_DIGITS).alias("to_beat")
        thresholds = materialize(
            recommendations.filter(col("position") == self.k)
            .select("user_id", threshold)
            .filter("to_beat > 0")
        )
        cutoff = SLACK * col("to_beat") / self.after_one_step
        pushed = materialize(
            self.step.push(lookup_join(seeds.frame, thresholds, ["user_id"]), cutoff)
        ).frame

        residual = (
            (1 - self.restart - self.after_one_step) * sqrt(F.sum("score"))
        ).alias("residual")
        residuals = pushed.filter(isnull("movie_id")).groupBy("user_id").agg(residual)
        user_bounds = materialize(residuals.join(thresholds.frame, "user_id"))
        reached_candidates = lookup_join(
            lookup_join(pushed, candidates, ["movie_id"]), user_bounds, ["user_id"]
        )
        can_enter_top_k = self.after_one_step * col("score") + col("residual") * col(
            "pull"
        ) >= col("to_beat")
        unreached_min_norm = coalesce(
            try_divide((1 - SLACK) * col("to_beat"), "residual"), lit(math.inf)
        )
        norms = (
            reached_candidates.filter(can_enter_top_k)
            .select("user_id", "pull")
            .union(user_bounds.frame.select("user_id", unreached_min_norm))
        )
        min_norms = norms.groupBy("user_id").agg(F.min("pull").alias("pull"))
        all_users = (
            seeds.frame.select("user_id").distinct().join(min_norms, "user_id", "left")
        )
        return materialize(
            all_users.select("user_id", _to_log_level(coalesce_zero("pull")))
        ).frame

    def best(self, seeds: Stored) -> DataFrame:
        """Return the top-k ``(user_id, position, movie_id, score)`` rows for each user in ``seeds``."""
        shortlist = self.shortlist()
        recommendations = materialize(self.best_among(shortlist.frame, seeds)).frame
        remaining_movies = lookup_join(
            self.movies.frame, shortlist, ["movie_id"], "left_anti"
        )
        candidates = materialize(
            remaining_movies.select("movie_id", "pull", _to_log_level(col("pull")))
        )
        if not candidates.rows:
            return recommendations
        user_levels = self.weakest_rivals(seeds, recommendations, candidates)
        min_level, num_movie_walks, num_user_walks = _find_min_cost_level(
            candidates.frame, user_levels
        )
        is_covered = col("level") >= min_level
        if num_movie_walks:
            users_to_rescore = user_levels.filter(
                is_covered
                & (col("level") <= candidates.frame.agg(F.max("level")).first()[0])
            )
            recommendations = recommendations.union(
                self.best_among(
                    candidates.frame.filter(is_covered),
                    filter_by_users(seeds, users_to_rescore),
                )
            )
        if num_user_walks:
            forward_scores = self.walk(
                filter_by_users(seeds.frame, user_levels.filter(~is_covered))
            ).filter(isnull("rating"))
            recommendations = (
                filter_by_users(recommendations, user_levels.filter(is_covered))
                .select(*RATING_KEY, "score")
                .union(forward_scores.select(*RATING_KEY, "score"))
            )
        return top_k_per_user(recommendations, self.k).select(*RECOMMENDATION_COLUMNS)


def recommend_by_random_walk(
    ratings: DataFrame | Stored,
    k: int,
    steps: int,
    restart: float,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies after ``steps`` steps of ``p' = (1 - restart) * p W + restart * start``."""
    if steps < 1 or not 0 <= restart < 1:
        raise ValueError(
            "a walk needs at least one step and a restart probability from 0 to below 1"
        )
    ratings = ensure_materialized(ratings)
    user_ratings = filter_by_users(ratings, users)
    seed_probabilities = user_ratings.frame.groupBy("user_id").agg(
        (1 / F.count("*")).alias("rating")
    )
    seeds = lookup_join(
        user_ratings.frame.select(*RATING_KEY),
        user_ratings.derive(seed_probabilities),
        ["user_id"],
    )
    if co_rater_scorer := try_co_rater_scorer(ratings, user_ratings, steps=steps):
        return co_rater_scorer.walk(seeds, k, steps, restart)
    counts = materialize(cooccurrence(ratings))
    weights = counts.derive(normalize_rows(counts))
    if (
        scorer := Scorer(weights.derive(_transpose_weights(weights.frame)))
    ).is_broadcast:
        return scorer.walk(seeds, k, steps, restart)
    return _TiledWalkSearch(materialize(weights.frame).frame, k, steps, restart).best(
        materialize(seeds)
    )
