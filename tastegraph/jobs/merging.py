"""Merge the rating log, rating files and archived histories into a single ratings table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json, when

from tastegraph.operators.ratings import (
    RATING_KEY,
    explode_histories,
    filter_invalid_rows,
    filter_valid_rows,
)
from tastegraph.sources import folders
from tastegraph.sources.formats import HISTORIES, RATINGS
from tastegraph.sources.scratch import Stored, save_table
from tastegraph.sources.text_files import Quarantine


def _union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (df.withColumn("source", lit(name)) for name, df in sources.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def merge_sources(
    rating_log: DataFrame, file_ratings: DataFrame, archived_ratings: DataFrame
) -> DataFrame:
    """Deduplicate to one rating per user and movie, with ``source`` precedence ``log``, ``file``, then ``archive``.

    Within the log, the latest rating wins. The other two sources are unordered, so the highest rating wins.
    """
    ratings = _union_sources(
        {
            "log": filter_valid_rows(rating_log),
            "file": file_ratings,
            "archive": archived_ratings,
        }
    )
    rating_by_source = {
        "log": max_by("rating", "rating_id"),
        "file": F.max(when(col("source") == "file", col("rating"))),
        "archive": F.max(when(col("source") == "archive", col("rating"))),
    }
    return ratings.groupBy(*RATING_KEY).agg(
        coalesce(*rating_by_source.values()).alias("rating"),
        coalesce(
            *(
                when(rating.isNotNull(), name)
                for name, rating in rating_by_source.items()
            )
        ).alias("source"),
        sum(
            rating.isNotNull().cast("int") for rating in rating_by_source.values()
        ).alias("source_count"),
    )


def write_merged_ratings(
    log: DataFrame, rating_lines: DataFrame, history_lines: DataFrame, table_dir: str
) -> Stored:
    """Merge a rating log with the ``line`` columns of rating and history files, quarantining invalid records."""
    folders.require_absent(log.sparkSession, table_dir)
    invalid_by_source = {
        "log": filter_invalid_rows(log).select(
            to_json(struct(*log.columns)).alias("line"), "reason"
        ),
        "file": RATINGS.bad_lines(rating_lines),
        "archive": HISTORIES.bad_lines(history_lines),
    }
    Quarantine.beside(table_dir).take(_union_sources(invalid_by_source))
    archived_ratings = explode_histories(HISTORIES.good_records(history_lines))
    return save_table(
        merge_sources(log, RATINGS.good_records(rating_lines), archived_ratings),
        table_dir,
    )
