"""Approximate all-pairs cosine similarity search over movies that avoids self-joining long user histories.

Users are globally ordered, shortest histories first. From any user onward, the remaining contribution to a cosine is
bounded by the product of the two suffix norms (Anastasiu and Karypis, 2014). Prefix filtering indexes and joins only
ratings where that bound still reaches the threshold, which excludes most long histories, the main source of pairs. A
cosine well above the threshold must accumulate the excess within the prefix, and only such pairs become candidates.

Each movie's ratings are also sampled, favouring large values, so the cost stops growing with the number of users.
Sampling is coordinated: all movies share one random value per user, which preserves co-raters (Daliri et al., 2024).
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sqrt,
    struct,
)

from tastegraph.functions import kernels
from tastegraph.functions.numbers import hash_bucket, explode_buckets, unit_hash
from tastegraph.operators.cooccurrence import PAIR_KEY, alias_pair_side
from tastegraph.operators.joins import TILES_PER_TASK, lookup_join, tiled_join
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.session import task_count, task_rows
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# Users are ordered by band. These set the bands per doubling of history length and the hash splits within each band.
BANDS_PER_DOUBLING = 4
SPLITS_PER_BAND = 8

# Number of suffix norm levels in the index. Only level pairs whose bound can reach the threshold are joined.
LEVELS = 8


def normalize_and_sample_ratings(ratings: Stored, sample_size: int) -> Stored:
    """L2-normalize each movie's ratings and flag a sample, returning ``(user_id, movie_id, rating, rest, is_drawn)``.

    ``rest`` is the suffix norm of the normalized vector from the user's band onward. Zero ratings are dropped.
    """
    band = floor(BANDS_PER_DOUBLING * log2(count("*"))) * SPLITS_PER_BAND + hash_bucket(
        SPLITS_PER_BAND, "user_id"
    )
    bands = ratings.derive(ratings.frame.groupBy("user_id").agg(band.alias("band")))
    banded = lookup_join(
        ratings.frame.select(*RATING_KEY, "rating").filter(col("rating") != 0),
        bands,
        ["user_id"],
    )
    # Pre-aggregate so the windows process one row per movie and band, however many raters a movie has.
    by_movie = Window.partitionBy("movie_id")
    norm, suffix_norm = (
        sqrt(F.sum("squares").over(window))
        for window in (by_movie, by_movie.orderBy(desc("band")))
    )
    squares = banded.groupBy("movie_id", "band").agg(
        F.sum(col("rating") * col("rating")).alias("squares")
    )
    norms = squares.select(
        "movie_id", "band", norm.alias("length"), suffix_norm.alias("rest")
    ).filter(col("length") > 0)
    joined = lookup_join(banded, norms, ["movie_id", "band"])
    normalized = joined.select(
        *RATING_KEY,
        *((col(name) / col("length")).alias(name) for name in ("rating", "rest")),
    )
    is_sampled = unit_hash("user_id") < sample_size * col("rating") ** 2
    return materialize(
        normalized.withColumn("is_drawn", is_sampled), drawn=count_if("is_drawn")
    )


def join_prefixes(ratings: DataFrame, threshold: float) -> DataFrame:
    """Self-join sampled ratings on user, pairing only suffix norm levels that may reach the threshold."""
    level = floor(LEVELS * log(least("rest", lit(1.0))) / math.log(threshold)).cast(
        "int"
    )
    index = (
        ratings.filter(col("is_drawn") & (col("rest") > threshold))
        .withColumn("level", level)
        .drop("is_drawn")
    )
    probes = alias_pair_side(index, "a").filter(col("level_a") < LEVELS)
    probes = probes.withColumn(
        "level_b", explode_buckets(least(col("level_a") + 1, LEVELS - col("level_a")))
    )
    return tiled_join(probes, alias_pair_side(index, "b"), ["user_id", "level_b"])


def _estimator_terms(
    rating_a: Column, rating_b: Column, sample_size: int
) -> tuple[Column, Column]:
    """Return the contribution of a user sampled for both movies to the unbiased cosine estimate and its variance."""
    inclusion_prob = least(
        sample_size * rating_a * rating_a, sample_size * rating_b * rating_b, lit(1.0)
    )
    term = rating_a * rating_b / inclusion_prob
    return term, term * term * (1 - inclusion_prob)


def _find_candidate_pairs(
    ratings: DataFrame, threshold: float, recall_threshold: float, sample_size: int
) -> DataFrame:
    is_canonical = (col("level_a") > col("level_b")) | (col("movie_a") < col("movie_b"))
    terms = join_prefixes(ratings, threshold).filter(
        is_canonical & (col("rest_a") * col("rest_b") > threshold)
    )
    term, variance = _estimator_terms(col("rating_a"), col("rating_b"), sample_size)
    pairs = terms.groupBy(
        least(*PAIR_KEY).alias("movie_a"), greatest(*PAIR_KEY).alias("movie_b")
    )
    prefix_bounds = pairs.agg(
        (F.sum(term) + 3 * sqrt(F.sum(variance))).alias("at_most")
    )
    return prefix_bounds.filter(
        col("at_most") + threshold >= recall_threshold - 1e-12
    ).select(*PAIR_KEY)


def build_sample_tiles(pairs: Stored, ratings: Stored, min_tiles: int) -> DataFrame:
    """Union pairs and samples, keyed by ``tile``. Each movie's sample is replicated once per tile that references it.

    Movies are hashed into buckets. A tile covers the pairs between two buckets, so it holds at most their samples.
    """
    max_rows = task_rows(ratings.frame.sparkSession)
    num_buckets = math.ceil(
        max(
            math.sqrt(max(min_tiles, pairs.rows / max_rows)),
            2 * ratings.totals["drawn"] / max_rows,
        )
    )
    tile = hash_bucket(num_buckets, "movie_a").cast(
        "bigint"
    ) * num_buckets + hash_bucket(num_buckets, "movie_b")
    tiled = pairs.frame.withColumn("tile", tile)
    movie_tiles = tiled.select(
        explode(array(*PAIR_KEY)).alias("movie_id"), "tile"
    ).distinct()
    sampled_by_movie = ratings.frame.filter("is_drawn").groupBy("movie_id")
    samples = sampled_by_movie.agg(
        collect_list(struct("user_id", "rating")).alias("sample")
    )
    return tiled.unionByName(
        samples.join(movie_tiles.hint("merge"), "movie_id"), allowMissingColumns=True
    )


def _estimate_cosines(pairs: Stored, ratings: Stored, sample_size: int) -> DataFrame:
    """Estimate ``(movie_a, movie_b, similarity, error)`` from full samples, in one row per pair for any rater count."""

    def estimate_tile(tile: pa.Table) -> pa.Table:
        tile_pairs, samples = (
            tile.select(columns).drop_null()
            for columns in (PAIR_KEY, ("movie_id", "sample"))
        )
        return kernels.estimate_cosines(tile_pairs, samples, sample_size)

    num_tasks = task_count(
        ratings.frame.sparkSession, pairs.rows * math.sqrt(sample_size)
    )
    id_type = dict(pairs.frame.dtypes)["movie_a"]
    tiles = (
        build_sample_tiles(pairs, ratings, TILES_PER_TASK * num_tasks)
        .repartition(num_tasks, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        estimate_tile,
        f"movie_a {id_type}, movie_b {id_type}, similarity double, error double",
    )


def _compute_exact_cosines(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute exact cosines for the given pairs as dot products over all their movies' normalized ratings."""
    movie_ids = pairs.select(explode(array(*PAIR_KEY)).alias("movie_id")).distinct()
    ratings = materialize(
        lookup_join(
            ratings.select(*RATING_KEY, "rating"), movie_ids, ["movie_id"], "left_semi"
        )
    ).frame
    terms = tiled_join(alias_pair_side(ratings, "a"), pairs, ["movie_a"]).join(
        alias_pair_side(ratings, "b"), ["user_id", "movie_b"]
    )
    dot = F.sum(col("rating_a") * col("rating_b"))
    return terms.groupBy(*PAIR_KEY).agg(least(dot, lit(1.0)).alias("similarity"))


def approx_item_cosine(
    ratings: DataFrame | Stored,
    threshold: float = 0.3,
    sample_size: int = 1024,
    most_error: float = 0.08,
    recall_threshold: float | None = None,
) -> DataFrame:
    """``(movie_a, movie_b, similarity)`` for pairs ``movie_a < movie_b`` with an estimated cosine above ``threshold``.

    Pairs from ``sure_from`` up, by default a third above the threshold, are found; those in between may be missed.
    Between movies with so few ratings that their samples are whole, that is certain and the value is exact. Other
    estimates are unbiased, with a standard error under ``sqrt(2 / sample_size)``. One that owes its size to a few
    unlikely draws, so that its own standard error exceeds ``most_error``, is worked out exactly instead.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    recall_threshold = (
        min(4 / 3 * threshold, (1 + threshold) / 2)
        if recall_threshold is None
        else recall_threshold
    )
    normalized = normalize_and_sample_ratings(ensure_materialized(ratings), sample_size)
    # The tolerance prevents floating-point summation order from affecting pairs that lie exactly at the threshold.
    is_similar = col("similarity") > threshold + 1e-12
    is_noisy = col("error") > most_error
    candidates = materialize(
        _find_candidate_pairs(
            normalized.frame, threshold, recall_threshold, sample_size
        )
    )
    similar = materialize(
        _estimate_cosines(candidates, normalized, sample_size).filter(is_similar),
        noisy=count_if(is_noisy),
    )
    reliable = similar.frame.filter(~is_noisy).drop("error")
    noisy = similar.frame.filter(is_noisy).select(*PAIR_KEY)
    return (
        reliable.union(
            _compute_exact_cosines(noisy, normalized.frame).filter(is_similar)
        )
        if similar.totals["noisy"]
        else reliable
    )
