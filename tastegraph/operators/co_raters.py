"""Co-occurrence scoring for a subset of users, without building the item-item matrix.

Given the user-item interaction matrix B and the ratings to score R, the unnormalized scores are ``R (B^T B)``.
Evaluating this as ``(R B^T) B`` joins each user to their co-raters, and then to the co-raters' movies. The cost scales
with the number of users scored rather than the sum of squared history lengths, so it is cheaper for small user sets.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least, lit, sqrt

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.joins import prefiltered_join, lookup_join, tiled_join
from tastegraph.operators.opposed import find_nonpositive_pairs
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.scoring import (
    RECOMMENDATION_COLUMNS,
    Scorer,
    top_k_per_user,
    cooccurrence_scorer,
)
from tastegraph.operators.similarity import cosine_scorer, item_cosine, squared_norms
from tastegraph.session import MIN_TASK_FRACTION, task_rows
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

PER_USER_COLUMNS = ("user_id", "fill", "wanted")


class CoRaterScorer:
    """Computes the same scores and recommendations as ``cooccurrence_scorer``, without generating movie pairs.

    A movie's row total is the sum of its raters' history lengths, so it takes only one pass over the cells.
    ``times`` may be fractional: with ratings L2-normalized per movie, the counts become cosine similarities.
    """

    def __init__(self, cells: DataFrame | Stored, times: str | None = None):
        times_col = (col(times) if times else lit(1).cast("bigint")).alias("times")
        self._cells = ensure_materialized(cells).select(
            col("user_id").alias("rater"), "movie_id", times_col
        )
        cells_df = self._cells.frame
        history_sizes = cells_df.groupBy("rater").agg(
            count("*").cast("double").alias("movies"), F.sum("times").alias("rows")
        )
        # For models that handle oversized histories separately, cap each history's cost at the long-history threshold.
        length_cap = math.sqrt(MIN_TASK_FRACTION * task_rows(cells_df.sparkSession))
        movie_stats = (
            lookup_join(cells_df, self._cells.derive(history_sizes), ["rater"])
            .groupBy("movie_id")
            .agg(
                F.sum(col("times") * col("rows")).alias("row_total"),
                count("*").alias("raters"),
                F.sum("movies").alias("reach"),
                F.sum(least("movies", lit(length_cap))).alias("pairs"),
            )
        )
        self._movies = materialize(
            movie_stats, pairs=F.sum("pairs"), all_pairs=F.sum("reach")
        )

    def rows_saved(
        self, ratings: Stored, steps: int = 1, giants_apart: bool = False
    ) -> float:
        """Estimate the rows saved by scoring these ratings directly instead of building the matrix.

        Both costs are measured from the data. Each random walk step after the first is assumed to reach all cells.
        """
        with_stats = lookup_join(
            ratings.frame.select(*RATING_KEY), self._movies, ["movie_id"]
        )
        cell_count = lit(float(self._cells.rows))
        user_cost = (
            F.sum("raters")
            + least(F.sum("reach"), cell_count)
            + 2 * (steps - 1) * cell_count
        )
        total_cost = (
            with_stats.groupBy("user_id")
            .agg(user_cost.alias("rows"))
            .agg(F.sum("rows"))
            .first()[0]
        )
        return (self._movies.totals["pairs" if giants_apart else "all_pairs"] or 0) - (
            total_cost or 0
        )

    def scores(
        self, ratings: DataFrame | Stored, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return ``(user_id, movie_id, score)`` for movies that co-occur with the user's, including rated ones."""
        return self._scores(ensure_materialized(ratings).frame, fill).select(
            *RATING_KEY, "score"
        )

    def recommend(
        self, ratings: DataFrame | Stored, k: Column | int, fill: Column | float = 0.0
    ) -> DataFrame:
        """Return each user's top unrated movies as ``(user_id, position, movie_id, score)``. ``k`` may vary by user."""
        ratings_df = ensure_materialized(ratings).frame
        max_k = k if isinstance(k, int) else ratings_df.agg(F.max(k)).first()[0] or 0
        unrated = self._scores(ratings_df, fill, k).join(
            ratings_df.select(*RATING_KEY), list(RATING_KEY), "left_anti"
        )
        return (
            top_k_per_user(unrated, max_k)
            .filter(col("position") <= col("wanted"))
            .select(*RECOMMENDATION_COLUMNS)
        )

    def walk(
        self, seeds: DataFrame | Stored, k: int, steps: int, restart: float
    ) -> DataFrame:
        """Recommend by random walk with restart: ``steps`` iterations of ``p' = (1 - restart) * p W + restart * seeds``."""
        seeds = ensure_materialized(seeds).frame
        state = self._with_row_totals(seeds).withColumnRenamed("rating", "score")
        for _ in range(steps):
            outgoing = materialize(
                state.select(
                    *RATING_KEY, (col("score") / col("row_total")).alias("rating")
                )
            )
            incoming = self._scores(outgoing.frame, 0.0).join(
                seeds, list(RATING_KEY), "left"
            )
            state = incoming.withColumn(
                "score",
                (1 - restart) * col("total") + restart * coalesce_zero("rating"),
            )
        return top_k_per_user(state.filter(isnull("rating")), k).select(
            *RECOMMENDATION_COLUMNS
        )

    def weights_between(self, recommended: DataFrame, rated: DataFrame) -> DataFrame:
        """Return the model's ``(movie_a, movie_b, pair_count, weight)`` entries between two ``movie_id`` tables.

        Histories are filtered to those movies before the self-join.
        """

        def build_join_side(side: str, movies: DataFrame) -> DataFrame:
            cells = lookup_join(
                self._cells.frame,
                movies.select("movie_id").distinct(),
                ["movie_id"],
                "left_semi",
            )
            return materialize(
                cells.withColumnsRenamed(
                    {"movie_id": f"movie_{side}", "times": f"times_{side}"}
                )
            ).frame

        pairs = tiled_join(
            build_join_side("a", recommended), build_join_side("b", rated), ["rater"]
        )
        counts = materialize(
            pairs.groupBy(*PAIR_KEY).agg(
                F.sum(col("times_a") * col("times_b")).alias("pair_count")
            )
        )
        joined = lookup_join(
            counts.frame,
            self._movies.select(col("movie_id").alias("movie_a"), "row_total"),
            ["movie_a"],
        )
        return joined.select(
            *PAIR_KEY,
            "pair_count",
            (col("pair_count") / col("row_total")).alias("weight"),
        )

    def _scores(
        self, ratings: DataFrame, fill: Column | float, k: Column | int = 0
    ) -> DataFrame:
        user_ratings = ratings.select(
            *RATING_KEY,
            "rating",
            lit(fill).cast("double").alias("fill"),
            lit(k).alias("wanted"),
        )
        sums = materialize(
            self._sums(user_ratings.withColumn("rating", col("rating") - col("fill")))
        ).frame
        return self._with_row_totals(sums).withColumn(
            "score", col("fill") + col("total") / col("row_total")
        )

    def _sums(self, ratings: DataFrame) -> DataFrame:
        """Return the count-weighted rating sum (``total``) and its number of ``terms`` per user and reachable movie."""
        overlap_aggs = F.sum(col("rating") * col("times")).alias("in_common"), count(
            "*"
        ).alias("terms")
        co_raters = (
            prefiltered_join(self._cells.frame, ratings, ["movie_id"])
            .groupBy(*PER_USER_COLUMNS, "rater")
            .agg(*overlap_aggs)
        )
        score_aggs = F.sum(col("in_common") * col("times")).alias("total"), F.sum(
            "terms"
        ).alias("terms")
        return (
            prefiltered_join(self._cells.frame, co_raters, ["rater"])
            .groupBy(*PER_USER_COLUMNS, "movie_id")
            .agg(*score_aggs)
        )

    def _with_row_totals(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self._movies.select("movie_id", "row_total"), ["movie_id"]
        )


class _PositiveCosineScorer(CoRaterScorer):
    """Sums over all cosine similarities, then subtracts the contribution of the non-positive pairs.

    Term counts identify exactly which movies are reachable only through such pairs, and those get no score.
    """

    def __init__(self, base_scorer: CoRaterScorer, nonpositive_pairs: Stored):
        self._cells = base_scorer._cells
        self._opposed = nonpositive_pairs.frame
        corrections = self._opposed.select("movie_a", -col("similarity"))
        totals = base_scorer._movies.frame.select("movie_id", "row_total").union(
            corrections
        )
        self._movies = materialize(
            totals.groupBy("movie_id").agg(F.sum("row_total").alias("row_total"))
        )

    def _sums(self, ratings: DataFrame) -> DataFrame:
        joined = prefiltered_join(
            self._opposed, ratings.withColumnRenamed("movie_id", "movie_b"), ["movie_b"]
        )
        corrections = joined.select(
            *PER_USER_COLUMNS,
            "movie_a",
            -col("similarity") * col("rating"),
            -col("co_raters"),
        )
        grouped = (
            super()
            ._sums(ratings)
            .union(corrections)
            .groupBy(*PER_USER_COLUMNS, "movie_id")
        )
        return grouped.agg(
            *(F.sum(name).alias(name) for name in ("total", "terms"))
        ).filter(col("terms") > 0)


def try_co_rater_scorer(
    cells: Stored,
    query_ratings: Stored,
    times: str | None = None,
    steps: int = 1,
    giants_apart: bool = False,
) -> CoRaterScorer | None:
    """Return a ``CoRaterScorer`` if ``query_ratings`` is a small enough subset to beat a full model, else ``None``."""
    if query_ratings.rows >= cells.rows:
        return None
    scorer = CoRaterScorer(cells, times)
    return (
        scorer if scorer.rows_saved(query_ratings, steps, giants_apart) >= 0 else None
    )


def choose_cooccurrence_scorer(
    cells: Stored, query_ratings: Stored, times: str | None = None
) -> Scorer | CoRaterScorer:
    """Return the cheaper co-occurrence scorer for ``query_ratings``, a subset of ``cells``."""
    return try_co_rater_scorer(
        cells, query_ratings, times, giants_apart=True
    ) or cooccurrence_scorer(cells, times)


def _try_co_rater_cosine_scorer(
    ratings: Stored, query_ratings: Stored
) -> CoRaterScorer | None:
    nonzero = ratings.frame.filter(col("rating") * col("rating") > 0)
    with_norms = lookup_join(
        nonzero, ratings.derive(squared_norms(nonzero)), ["movie_id"]
    )
    normalized_rating = (col("rating") / sqrt("squares")).alias("unit")
    normalized = materialize(
        with_norms.select(*RATING_KEY, "rating", normalized_rating),
        negative=count_if(col("rating") < 0),
    )
    scorer = CoRaterScorer(normalized, "unit")
    if (rows_saved := scorer.rows_saved(query_ratings)) < 0:
        return None
    if not normalized.totals["negative"]:
        return scorer
    nonpositive_pairs = find_nonpositive_pairs(normalized, rows_saved)
    return (
        _PositiveCosineScorer(scorer, nonpositive_pairs) if nonpositive_pairs else None
    )


def choose_cosine_scorer(
    ratings: Stored, query_ratings: Stored
) -> Scorer | CoRaterScorer:
    """Like ``choose_cooccurrence_scorer``, but weighted by positive cosine similarity instead of co-rater count."""
    scorer = (
        _try_co_rater_cosine_scorer(ratings, query_ratings)
        if query_ratings.rows < ratings.rows
        else None
    )
    return scorer or cosine_scorer(item_cosine(ratings))
