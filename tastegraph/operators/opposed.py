"""Find co-rated movie pairs with non-positive cosine similarity, without generating all pairs.

Such a pair requires a user who rated one movie above 0 and the other below. These negative terms are summed first.
All other terms can only increase the dot product, so the raters of the less-rated movie are processed in waves of
increasing size, and a pair is pruned as soon as its sum is positive. Only pairs that are never pruned need every rater.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, struct

from tastegraph.functions.numbers import hash_bucket
from tastegraph.operators.cooccurrence import PAIR_KEY, alias_pair_side, mirror
from tastegraph.operators.joins import prefiltered_join, lookup_join
from tastegraph.operators.ratings import RATING_KEY, count_raters
from tastegraph.sources.scratch import Stored, materialize

FIRST_WAVE_RATERS = 32
WAVE_GROWTH_FACTOR = 8

SUM_COLUMNS = ("co_raters", "dot", "similarity")


def _terms(co_ratings: DataFrame) -> DataFrame:
    products = (col(f"{name}_a") * col(f"{name}_b") for name in ("rating", "unit"))
    return co_ratings.select(*PAIR_KEY, "raters_a", lit(1), *products).toDF(
        *PAIR_KEY, "raters", *SUM_COLUMNS
    )


def _negative_dot_terms(cells: DataFrame) -> DataFrame:
    """Return the negative terms of all dot products, with the less-rated movie as ``movie_a``."""
    liked = alias_pair_side(cells.filter("rating > 0"), "a")
    disliked = alias_pair_side(cells.filter("rating < 0"), "b")
    sides = [
        struct(
            col(f"raters_{side}").alias("raters"), col(f"movie_{side}").alias("movie")
        )
        for side in "ab"
    ]
    less_rated = least(*sides)
    more_rated = greatest(*sides)
    ordered_pair = {
        "movie_a": less_rated.movie,
        "raters_a": less_rated.raters,
        "movie_b": more_rated.movie,
    }
    return _terms(
        prefiltered_join(liked, disliked, ["user_id"]).withColumns(ordered_pair)
    )


def agreeing_terms(pairs: Stored, heard: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the positive dot product terms of ``pairs``, using only the ratings of ``movie_a`` in ``heard``."""
    candidates = prefiltered_join(
        alias_pair_side(heard, "a"), pairs.select(*PAIR_KEY), ["movie_a"]
    )
    co_ratings = prefiltered_join(
        alias_pair_side(cells, "b"), candidates, ["user_id", "movie_b"]
    )
    return _terms(co_ratings.filter((col("rating_a") > 0) == (col("rating_b") > 0)))


def find_nonpositive_pairs(ratings: Stored, row_budget: float) -> Stored | None:
    """Return ``(movie_a, movie_b, co_raters, similarity)``, in both directions, for cosine similarities of 0 or less.

    ``ratings`` has ``(user_id, movie_id, rating, unit)``, where ``rating`` is nonzero and ``unit`` is L2-normalized per
    movie. Each wave's size is computed before it runs. Returns None if the total would exceed ``row_budget`` rows.
    """
    negative_term_count = count_if(col("rating") < 0).cast("double") * count_if(
        col("rating") > 0
    )
    row_budget -= (
        ratings.frame.groupBy("user_id")
        .agg(negative_term_count.alias("terms"))
        .agg(F.sum("terms"))
        .first()[0]
        or 0
    )
    if row_budget < 0:
        return None
    cells = lookup_join(
        ratings.frame, materialize(count_raters(ratings.frame)), ["movie_id"]
    )
    terms = _negative_dot_terms(cells)
    start = 0
    end = FIRST_WAVE_RATERS
    while True:
        sums = terms.groupBy(*PAIR_KEY, "raters").agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS)
        )
        wave_size = greatest(least("raters", lit(end)) - start, lit(0))
        pairs = materialize(sums.filter("dot <= 0"), wave=F.sum(wave_size))
        if not pairs.totals["wave"]:
            return materialize(
                mirror(pairs.frame.select(*PAIR_KEY, "co_raters", "similarity"))
            )
        if (row_budget := row_budget - pairs.totals["wave"]) < 0:
            return None
        wave_cells = cells.filter(
            hash_bucket(col("raters"), *RATING_KEY).between(start, end - 1)
        )
        terms = pairs.frame.union(agreeing_terms(pairs, wave_cells, ratings.frame))
        start = end
        end = end * WAVE_GROWTH_FACTOR
