"""Recommender pipeline over text files, with five stages that run individually or as one resumable job.

ratings -> histories -> counts -> weights -> partial scores -> scores, from which each user's top k is selected

A stage fails if its output directory already exists. Malformed input lines are written to ``<output>.quarantine``;
with ``strict`` they fail the stage instead. Each rating produces hundreds of partial scores, so these are gzipped
once they exceed the target row count for one task.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit

from tastegraph.operators.cooccurrence import (
    cooccurrence,
    history_cooccurrence,
    normalize_rows,
)
from tastegraph.operators.ratings import (
    RATING_KEY,
    dedupe_ratings,
    explode_histories,
    filter_by_users,
    user_histories,
)
from tastegraph.operators.recommend import DEFAULT_K, top_k_unrated
from tastegraph.operators.scoring import (
    Scorer,
    estimate_product_count,
    partial_scores,
    sum_scores,
)
from tastegraph.session import task_rows
from tastegraph.sources import folders
from tastegraph.sources.formats import COUNTS, HISTORIES, RATINGS, SCORES, WEIGHTS
from tastegraph.sources.scratch import (
    Stored,
    materialize,
    save_table,
    ensure_materialized,
)
from tastegraph.sources.text_files import (
    Quarantine,
    is_compressed,
    read_input,
    read_lines,
    read_stage,
    write_stage,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageFolders:
    """Output directory for each stage. Partial scores, by far the largest output, are written only if given a path."""

    histories: str
    counts: str
    weights: str
    scores: str
    partials: str | None = None

    @classmethod
    def under(cls, root: str) -> "StageFolders":
        """Build paths under ``root`` named after each stage, omitting partial scores."""
        return cls(
            f"{root}/histories", f"{root}/counts", f"{root}/weights", f"{root}/scores"
        )


def write_histories(
    spark: SparkSession, ratings_dir: str, out_dir: str, strict: bool = False
) -> None:
    """Group ratings by user and write one history line per user."""
    folders.require_absent(spark, out_dir)
    ratings = read_input(
        spark, ratings_dir, RATINGS, Quarantine.beside(out_dir, strict)
    )
    write_stage(user_histories(ratings), out_dir, HISTORIES, sort=True)


def write_counts(
    spark: SparkSession,
    histories_dir: str,
    out_dir: str,
    strict: bool = False,
    by_user: bool = False,
) -> None:
    """Write the co-occurrence count of each ordered movie pair across histories.

    Each line is a separate history, unless ``by_user`` is set to merge all lines for the same user.
    """
    folders.require_absent(spark, out_dir)
    histories = read_input(
        spark, histories_dir, HISTORIES, Quarantine.beside(out_dir, strict)
    )
    if by_user:
        counts = cooccurrence(
            dedupe_ratings(explode_histories(histories)), times="row_count"
        )
    else:
        counts = history_cooccurrence(histories)
    write_stage(counts, out_dir, COUNTS, sort=True)


def write_weights(spark: SparkSession, counts_dir: str, out_dir: str) -> None:
    """Write row-normalized weights: each pair count divided by the total for its first movie."""
    folders.require_absent(spark, out_dir)
    write_stage(normalize_rows(read_stage(spark, counts_dir, COUNTS)), out_dir, WEIGHTS)


def write_partial_scores(
    spark: SparkSession,
    weights_dir: str,
    ratings_dir: str,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write partial scores by multiplying each weight by each user's highest rating of the matching movie.

    Returns the written rows along with the rated movie column, which the output files omit.
    """
    folders.require_absent(spark, out_dir)
    weights = read_lines(spark, weights_dir)
    ratings = read_lines(spark, ratings_dir)
    bad_weights = WEIGHTS.bad_lines(weights).withColumn("source", lit(WEIGHTS.name))
    bad_ratings = RATINGS.bad_lines(ratings).withColumn("source", lit(RATINGS.name))
    Quarantine.beside(out_dir, strict).take(bad_weights.union(bad_ratings))
    return _write_products(
        WEIGHTS.good_records(weights),
        dedupe_ratings(RATINGS.good_records(ratings)),
        out_dir,
    )


def write_score_sums(spark: SparkSession, partials_dir: str, out_dir: str) -> None:
    """Sum partial scores by user and movie. The output is gzipped if the input is."""
    partials = read_stage(spark, partials_dir, SCORES)
    write_stage(
        sum_scores(partials, "score"), out_dir, SCORES, compress=is_compressed(partials)
    )


def write_top_k(
    spark: SparkSession,
    scores_dir: str,
    ratings_dir: str,
    table_dir: str,
    k: int = DEFAULT_K,
    strict: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Write and return each user's top ``k`` unrated movies from saved scores, optionally filtered to ``users``."""
    folders.require_absent(spark, table_dir)
    ratings = read_input(
        spark, ratings_dir, RATINGS, Quarantine.beside(table_dir, strict)
    )
    scores = read_stage(spark, scores_dir, SCORES)
    return save_table(
        top_k_unrated(
            filter_by_users(scores, users), filter_by_users(ratings, users), k
        ),
        table_dir,
    ).frame


def _write_products(
    weights: DataFrame, ratings: DataFrame | Stored, out_dir: str
) -> DataFrame:
    weights = ensure_materialized(weights)
    ratings = ensure_materialized(ratings.select(*RATING_KEY, "rating"))
    partials = partial_scores(weights, ratings)
    should_compress = estimate_product_count(weights, ratings) > task_rows(
        partials.sparkSession
    )
    write_stage(
        partials.withColumnRenamed("partial_score", "score"),
        out_dir,
        SCORES,
        compress=should_compress,
    )
    return partials


def run_recommender(
    spark: SparkSession, ratings_dir: str, out: StageFolders, strict: bool = False
) -> dict[str, bool]:
    """Run all incomplete stages and return, per stage, whether a previous run's output was reused.

    Each stage reads only the files of upstream stages, so a resumed run matches an uninterrupted one. A stage failure
    aborts the job.
    """

    def read_weights() -> DataFrame:
        return read_stage(spark, out.weights, WEIGHTS)

    @cache
    def read_ratings() -> Stored:
        return materialize(
            dedupe_ratings(
                explode_histories(read_stage(spark, out.histories, HISTORIES))
            )
        )

    stages = {
        "histories": lambda: write_histories(spark, ratings_dir, out.histories, strict),
        "counts": lambda: write_stage(
            cooccurrence(read_ratings(), times="row_count"),
            out.counts,
            COUNTS,
            sort=True,
        ),
        "weights": lambda: write_weights(spark, out.counts, out.weights),
    }
    if out.partials:
        stages["partials"] = lambda: _write_products(
            read_weights(), read_ratings(), out.partials
        )
        stages["scores"] = lambda: write_score_sums(spark, out.partials, out.scores)
    else:
        stages["scores"] = lambda: write_stage(
            Scorer(read_weights()).scores(read_ratings()), out.scores, SCORES
        )

    reused = {}
    for stage, run_stage in stages.items():
        reused[stage] = not folders.prepare_output_if_incomplete(
            spark, getattr(out, stage)
        )
        logger.info("%s: %s", stage, "already finished" if reused[stage] else "running")
        if not reused[stage]:
            run_stage()
    return reused


def build_stage_report(
    spark: SparkSession, out: StageFolders, reused: Mapping[str, bool]
) -> DataFrame:
    """Return ``(stage, reused, row_count, value_sum)`` for each stage in ``reused``, computed from its output files."""
    stage_specs = {
        "histories": (HISTORIES, "rating"),
        "counts": (COUNTS, "pair_count"),
        "weights": (WEIGHTS, "weight"),
        "partials": (SCORES, "score"),
        "scores": (SCORES, "score"),
    }

    def summarize_stage(stage: str) -> DataFrame:
        file_format, value_col = stage_specs[stage]
        records = read_stage(spark, getattr(out, stage), file_format)
        if file_format is HISTORIES:
            records = records.withColumn(
                value_col, aggregate("entries.rating", lit(0.0), lambda acc, x: acc + x)
            )
        return records.agg(
            lit(stage).alias("stage"),
            lit(reused[stage]).alias("reused"),
            count("*").alias("row_count"),
            coalesce(F.sum(value_col), lit(0.0)).alias("value_sum"),
        )

    return reduce(DataFrame.union, map(summarize_stage, reused))
