"""Recommender pipeline over text files with a configurable similarity metric and fill strategy for missing ratings."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, xxhash64

from tastegraph.operators.co_raters import (
    choose_cosine_scorer,
    choose_cooccurrence_scorer,
)
from tastegraph.operators.cooccurrence import cooccurrence_weights, normalize_rows
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import dedupe_ratings, filter_by_users, with_user_mean
from tastegraph.operators.recommend import DEFAULT_K
from tastegraph.operators.scoring import Scorer
from tastegraph.operators.similarity import item_cosine
from tastegraph.sources import folders
from tastegraph.sources.formats import MEANS, RATINGS, SCORES, WEIGHTS
from tastegraph.sources.scratch import Stored, materialize
from tastegraph.sources.text_files import (
    Quarantine,
    read_input,
    read_stage,
    write_stage,
)

SIMILARITIES = {
    "cooccurrence": lambda ratings: cooccurrence_weights(ratings, times="row_count"),
    "cosine": lambda ratings: normalize_rows(
        item_cosine(ratings).filter(col("similarity") > 0), "similarity"
    ),
}
FILL_STRATEGIES = ("zero", "mean")


def _validate_variant(similarity: str, fill: str) -> None:
    if similarity not in SIMILARITIES or fill not in FILL_STRATEGIES:
        raise ValueError(
            f"the similarity is one of {', '.join(SIMILARITIES)}, and the fill one of {', '.join(FILL_STRATEGIES)}"
        )


def _compute_users_checksum(users: DataFrame | None) -> str:
    if users is None:
        return "all"
    count, checksum = (
        users.select("user_id")
        .distinct()
        .agg(F.count("*"), bit_xor(xxhash64("user_id")))
        .first()
    )
    return f"{count}#{checksum}"


def run_variant(
    spark: SparkSession,
    ratings_dir: str,
    out_dir: str,
    similarity: str = "cosine",
    fill: str = "mean",
    users: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Run or resume the recommender from rating files to score files with the given similarity and fill strategy.

    Stages write to ``weights``, ``means`` and ``scores`` under ``out_dir``, and malformed lines go to ``quarantine``.
    Ratings are deduplicated to the highest per user and movie. ``users`` restricts scoring to those users, but weights
    are still computed from all ratings. A resumed run reuses completed stages, so it must use the same options.
    """
    _validate_variant(similarity, fill)
    folders.write_or_verify_marker(
        spark,
        f"{out_dir}/options",
        f"similarity={similarity} fill={fill} users={_compute_users_checksum(users)}",
    )

    @cache
    def read_ratings() -> Stored:
        raw_ratings = read_input(
            spark, ratings_dir, RATINGS, Quarantine(f"{out_dir}/quarantine", strict)
        )
        return materialize(dedupe_ratings(raw_ratings))

    def compute_scores() -> DataFrame:
        scorer = Scorer(read_stage(spark, f"{out_dir}/weights", WEIGHTS))
        user_ratings = filter_by_users(read_ratings(), users)
        if fill == "zero":
            return scorer.scores(user_ratings)
        means = read_stage(spark, f"{out_dir}/means", MEANS)
        return scorer.scores(
            lookup_join(user_ratings.frame, means, ["user_id"]), fill=col("user_mean")
        )

    stages = {
        WEIGHTS: lambda: SIMILARITIES[similarity](read_ratings()),
        MEANS: lambda: read_ratings()
        .frame.groupBy("user_id")
        .agg(avg("rating").alias("user_mean")),
        SCORES: compute_scores,
    }
    for file_format, build_stage in stages.items():
        if folders.prepare_output_if_incomplete(spark, f"{out_dir}/{file_format.name}"):
            write_stage(build_stage(), f"{out_dir}/{file_format.name}", file_format)


def write_offers(
    spark: SparkSession,
    ratings_dir: str,
    table_dir: str,
    similarity: str = "cosine",
    fill: str = "mean",
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Write each selected user's top ``k`` unrated movies to a new Parquet table, directly from rating files.

    The recommendations match those derived from ``run_variant`` scores, but no intermediate stages are saved and no
    weight matrix is built for a small set of ``users``. Malformed lines go to the table's quarantine.
    """
    _validate_variant(similarity, fill)
    folders.require_absent(spark, table_dir)
    raw_ratings = read_input(
        spark, ratings_dir, RATINGS, Quarantine.beside(table_dir, strict)
    )
    ratings = materialize(dedupe_ratings(raw_ratings))
    user_ratings = filter_by_users(ratings, users)
    scorer = (
        choose_cosine_scorer(ratings, user_ratings)
        if similarity == "cosine"
        else choose_cooccurrence_scorer(ratings, user_ratings, "row_count")
    )
    scorer_input, fill_value = (
        (with_user_mean(user_ratings), col("user_mean"))
        if fill == "mean"
        else (user_ratings, 0.0)
    )
    scorer.recommend(scorer_input, k, fill_value).write.mode("errorifexists").parquet(
        table_dir
    )
