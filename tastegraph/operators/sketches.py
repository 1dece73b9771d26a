"""Sketches of item-item metrics that avoid computing the full matrix. All sampling is hash-based and deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tastegraph.functions.numbers import hash_bucket, explode_buckets
from tastegraph.operators.cooccurrence import PAIR_KEY, item_pairs, with_movie_columns
from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import lookup_join, tiled_join
from tastegraph.operators.ratings import RATING_KEY, count_raters
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# MinHash values computed per row, limited so that the aggregation stays within whole-stage codegen.
HASHES_PER_ROW = 32

# Hash buckets per potential frequent pair, enough to keep a typical bucket's count well below the threshold.
BUCKETS_PER_FREQUENT_PAIR = 8


def _minhash_signatures(interactions: DataFrame, hashes: int) -> DataFrame:
    """Return ``(movie_id, signature)`` with the minimum hash of each movie's users under each hash function."""
    exploded = interactions.select(
        *RATING_KEY, explode_buckets(hashes // HASHES_PER_ROW).alias("part")
    )
    seeded = exploded.select(
        "movie_id", "part", xxhash64("user_id", "part").alias("seed")
    )
    min_hashes = array(
        *(F.min(xxhash64("seed", lit(i))) for i in range(HASHES_PER_ROW))
    )
    parts = seeded.groupBy("movie_id", "part").agg(min_hashes.alias("lowest"))
    sorted_parts = sort_array(collect_list(struct("part", "lowest")))
    return parts.groupBy("movie_id").agg(
        flatten(sorted_parts["lowest"]).alias("signature")
    )


def estimate_jaccard_similarity(
    interactions: DataFrame, threshold: float = 0.2, hashes: int = 256
) -> DataFrame:
    """``(movie_a, movie_b, overlap)`` for ``movie_a < movie_b``: Jaccard indexes estimated at ``threshold`` or more.

    Movies are summarised by MinHash signatures and only compared if they agree on two bands of two hashes. By default
    that finds 99.99% of the pairs at 0.3, and estimates have a standard error of about 0.03. Movies with the same
    signature are searched as one, so a large group of them is not paired again in every band.
    """
    if hashes <= 0 or hashes % HASHES_PER_ROW:
        raise ValueError(f"hashes must be a positive multiple of {HASHES_PER_ROW}")
    movies = materialize(
        _minhash_signatures(interactions, hashes).withColumn(
            "audience", xxhash64("signature")
        )
    )
    distinct_signatures = materialize(
        movies.frame.select("audience", "signature")
        .distinct()
        .toDF("movie_id", "signature")
    )

    signature = col("signature")
    band_starts = sequence(lit(0), lit(hashes - 2), lit(2))
    bands = transform(
        band_starts, lambda start: xxhash64(signature[start], signature[start + 1])
    )
    # Alias the band hash as user_id so that item_pairs pairs the signatures in the same LSH bucket.
    buckets = distinct_signatures.frame.select(
        explode(bands).alias("user_id"), "movie_id"
    )
    band_matches = (
        item_pairs(buckets).groupBy(*PAIR_KEY).count().filter(col("count") >= 2)
    )
    candidates = with_movie_columns(band_matches, distinct_signatures)
    # Different hash functions give different values, so the intersection size is the number of matching positions.
    jaccard = size(array_intersect("signature_a", "signature_b")) / hashes
    similar_pairs = candidates.select(*PAIR_KEY, jaccard.alias("overlap")).filter(
        col("overlap") >= threshold
    )

    pairs = materialize(similar_pairs.toDF("audience_a", "audience_b", "overlap")).frame
    for side in "ab":
        members = movies.frame.select("audience", "movie_id").toDF(
            f"audience_{side}", f"movie_{side}"
        )
        pairs = tiled_join(pairs, members, [f"audience_{side}"])
    unique_pairs = pairs.filter(
        (col("audience_a") != col("audience_b")) | (col("movie_a") < col("movie_b"))
    )
    return unique_pairs.select(least(*PAIR_KEY), greatest(*PAIR_KEY), "overlap").toDF(
        *PAIR_KEY, "overlap"
    )


def _count_movies_per_user(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("user_id").agg(
        count("*").cast("double").alias("length")
    )


def find_frequent_pairs(
    interactions: DataFrame | Stored, min_fraction: float = 0.0001
) -> DataFrame:
    """``(movie_a, movie_b, pair_count)`` for the pairs ``movie_a < movie_b`` that make up ``share`` of all or more.

    Movies with too few raters are dropped first. One pass then counts pairs into a fixed number of hash buckets, and
    a second counts only the pairs of buckets that reached the threshold (Park, Chen and Yu, 1995). No more than
    ``1 / share`` buckets can. The counts are exact.
    """
    interactions = ensure_materialized(interactions).frame.select(*RATING_KEY)
    total_pairs = (
        _count_movies_per_user(interactions)
        .agg(F.sum(col("length") * (col("length") - 1) / 2))
        .first()[0]
        or 0
    )
    threshold = round(min_fraction * total_pairs, 6)
    frequent_movies = count_raters(interactions).filter(col("raters") >= threshold)
    bucket = hash_bucket(round(BUCKETS_PER_FREQUENT_PAIR / min_fraction), *PAIR_KEY)
    pairs = item_pairs(
        lookup_join(interactions, frequent_movies, ["movie_id"], "left_semi"),
        diagonal=False,
    ).withColumn("bucket", bucket)
    frequent_buckets = pairs.groupBy("bucket").count().filter(col("count") >= threshold)
    counts = (
        lookup_join(pairs, frequent_buckets, ["bucket"], "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("pair_count"))
    )
    return counts.filter(col("pair_count") >= threshold)


def estimate_cooccurrence(
    interactions: DataFrame | Stored, sample_size: int = 50
) -> DataFrame:
    """Unbiased estimates of ``pair_count`` for ``movie_a < movie_b``, from at most ``sample_size`` movies per user.

    A sampled pair stands for as many pairs as were left out for it.
    """
    if sample_size < 2:
        raise ValueError("a sample needs two movies to hold a pair")
    interactions = ensure_materialized(interactions).frame.select(*RATING_KEY)
    long_histories = _count_movies_per_user(interactions).filter(
        col("length") > sample_size
    )
    weight = col("length") * (col("length") - 1) / (sample_size * (sample_size - 1))
    sample = top_k(
        interactions, ["user_id"], [xxhash64(*RATING_KEY), "movie_id"], sample_size
    )
    weighted = lookup_join(sample, long_histories, ["user_id"], "left").select(
        *RATING_KEY, coalesce(weight, lit(1.0)).alias("weight")
    )
    return (
        item_pairs(weighted, diagonal=False)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("weight_a").alias("pair_count"))
    )
