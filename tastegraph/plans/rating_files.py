"""Text file import and export for the recommender, and the jobs that run on those files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tastegraph.jobs import recommender, transfer, variants
from tastegraph.operators.recommend import DEFAULT_K
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources.formats import COUNTS, HISTORIES, RATINGS, SCORES, WEIGHTS
from tastegraph.sources.tables import read_table, unpack_lines
from tastegraph.sources.text_files import read_lines, read_stage


def export_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the rating log as text files and return the written lines."""
    ratings_dir = f"{resolve_output_dir(spark, out_dir)}/ratings"
    transfer.export_ratings(read_table(spark, data_dir, "ratings"), ratings_dir)
    return RATINGS.verdicts(read_lines(spark, ratings_dir)).select(
        *RATINGS.columns, "line"
    )


def read_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating files into a table and return the validation status of each line."""
    input_dir = unpack_lines(spark, data_dir, "rating_lines")
    transfer.load_ratings(
        spark, input_dir, f"{resolve_output_dir(spark, out_dir)}/ratings"
    )
    return RATINGS.verdicts(read_lines(spark, input_dir))


def read_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived histories into a table with one row per rating."""
    input_dir = unpack_lines(spark, data_dir, "history_lines")
    return transfer.load_histories(
        spark, input_dir, f"{resolve_output_dir(spark, out_dir)}/histories"
    ).frame


def user_histories_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate rating lines into one history line per user."""
    histories_dir = f"{resolve_output_dir(spark, out_dir)}/histories"
    recommender.write_histories(
        spark, unpack_lines(spark, data_dir, "rating_lines"), histories_dir
    )
    entry_count = size("entries").cast("bigint").alias("entry_count")
    return read_stage(spark, histories_dir, HISTORIES).select(
        "user_id", entry_count, "entries"
    )


def cooccurrence_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count co-occurrences of ordered movie pairs in the archived histories."""
    counts_dir = f"{resolve_output_dir(spark, out_dir)}/counts"
    recommender.write_counts(
        spark, unpack_lines(spark, data_dir, "history_lines"), counts_dir
    )
    return read_stage(spark, counts_dir, COUNTS)


def normalize_rows_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Row-normalise the saved co-occurrence counts from the archived histories into weights."""
    root_dir = resolve_output_dir(spark, out_dir)
    cooccurrence_job(spark, data_dir, root_dir)
    recommender.write_weights(spark, f"{root_dir}/counts", f"{root_dir}/weights")
    return read_stage(spark, f"{root_dir}/weights", WEIGHTS)


def partial_scores_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute partial scores by multiplying the saved co-occurrence weights by the ratings in the rating files."""
    root_dir = resolve_output_dir(spark, out_dir)
    normalize_rows_job(spark, data_dir, root_dir)
    ratings_dir = unpack_lines(spark, data_dir, "rating_lines")
    return recommender.write_partial_scores(
        spark, f"{root_dir}/weights", ratings_dir, f"{root_dir}/partials"
    )


def sum_scores_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the saved partial scores by user and movie."""
    root_dir = resolve_output_dir(spark, out_dir)
    partial_scores_job(spark, data_dir, root_dir)
    recommender.write_score_sums(spark, f"{root_dir}/partials", f"{root_dir}/scores")
    return read_stage(spark, f"{root_dir}/scores", SCORES)


def recommender_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the recommender pipeline on the rating files. Pass the ``out_dir`` of an interrupted run to resume it."""
    stage_dirs = recommender.StageFolders.under(resolve_output_dir(spark, out_dir))
    recommender.run_recommender(
        spark, unpack_lines(spark, data_dir, "rating_lines"), stage_dirs
    )
    return read_stage(spark, stage_dirs.scores, SCORES)


def top_k_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Run the recommender pipeline and select each user's top ``k`` unrated movies from its score files."""
    root_dir = resolve_output_dir(spark, out_dir)
    ratings_dir = unpack_lines(spark, data_dir, "rating_lines")
    stage_dirs = recommender.StageFolders.under(root_dir)
    recommender.run_recommender(spark, ratings_dir, stage_dirs)
    return recommender.write_top_k(
        spark, stage_dirs.scores, ratings_dir, f"{root_dir}/recommendations", k
    )


def cosine_mean_fill_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Run the recommender on the rating files with cosine weights, imputing the user's mean for unrated movies."""
    root_dir = resolve_output_dir(spark, out_dir)
    variants.run_variant(
        spark,
        unpack_lines(spark, data_dir, "rating_lines"),
        root_dir,
        "cosine",
        "mean",
        users,
    )
    return read_stage(spark, f"{root_dir}/scores", SCORES)
