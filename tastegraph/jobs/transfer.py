"""Load text files into typed tables, and export tables as input for the file-based jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    stack,
    when,
)

from tastegraph.functions.text import WRITABLE_DESTINATION, WRITABLE_MOVIE, matches
from tastegraph.operators.groups import collect_sorted_lists
from tastegraph.operators.ratings import (
    get_latest_ratings,
    explode_histories,
    invalid_reason,
)
from tastegraph.sources import folders
from tastegraph.sources.formats import ADJACENCY, HISTORIES, RANKS, RATINGS
from tastegraph.sources.scratch import Stored, save_table
from tastegraph.sources.text_files import (
    Quarantine,
    read_input,
    read_stage,
    write_stage,
)

logger = logging.getLogger(__name__)


def load_ratings(
    spark: SparkSession, ratings_dir: str, table_dir: str, strict: bool = False
) -> Stored:
    """Load rating files into a table ``(user_id, movie_id, rating)``."""
    folders.require_absent(spark, table_dir)
    return save_table(
        read_input(spark, ratings_dir, RATINGS, Quarantine.beside(table_dir, strict)),
        table_dir,
    )


def load_histories(
    spark: SparkSession, histories_dir: str, table_dir: str, strict: bool = False
) -> Stored:
    """Load history files into a table ``(user_id, position, movie_id, rating)``."""
    folders.require_absent(spark, table_dir)
    histories = read_input(
        spark, histories_dir, HISTORIES, Quarantine.beside(table_dir, strict)
    )
    return save_table(explode_histories(histories), table_dir)


def load_ranks(
    spark: SparkSession, ranks_dir: str, table_dir: str, strict: bool = False
) -> Stored:
    """Load a rank vector into a table ``(page, page_rank)``."""
    folders.require_absent(spark, table_dir)
    return save_table(
        read_input(spark, ranks_dir, RANKS, Quarantine.beside(table_dir, strict)),
        table_dir,
    )


def load_adjacency(spark: SparkSession, links_dir: str, table_dir: str) -> Stored:
    """Load link files into a table ``(src, dsts)``, counting lines with no destinations in the ``dead_ends`` metric."""
    folders.require_absent(spark, table_dir)
    table = save_table(
        read_stage(spark, links_dir, ADJACENCY),
        table_dir,
        dead_ends=count_if(size("dsts") == 0),
    )
    logger.info("%d of %d lines are dead ends", table.totals["dead_ends"], table.rows)
    return table


def _quarantine_invalid_rows(df: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rows with a non-null ``reason`` and return the valid rows."""
    folders.require_absent(df.sparkSession, out_dir)
    Quarantine.beside(out_dir).take(df.filter(isnotnull("reason")))
    return df.filter(isnull("reason")).drop("reason")


def export_ratings(log: DataFrame, out_dir: str) -> None:
    """Export a log's latest ratings as rating files, quarantining invalid rows and unserializable movie IDs."""
    reason = coalesce(
        invalid_reason(),
        when(~matches(col("movie_id"), WRITABLE_MOVIE), "unwritable_movie"),
    )
    write_stage(
        get_latest_ratings(
            _quarantine_invalid_rows(log.withColumn("reason", reason), out_dir)
        ),
        out_dir,
        RATINGS,
    )


def export_adjacency(links: DataFrame, out_dir: str) -> None:
    """Export a crawl as adjacency lists, one line per page, quarantining links with unserializable page IDs."""
    reasons = (
        when(~matches(col(name), WRITABLE_DESTINATION), f"unwritable_{name}")
        for name in ("src", "dst")
    )
    valid_links = _quarantine_invalid_rows(
        links.withColumn("reason", coalesce(*reasons)), out_dir
    )
    # The second stacked row ensures each destination gets a line even if it has no outgoing links.
    adjacency_rows = valid_links.select(
        stack(lit(2), "src", "dst", "dst", lit(None)).alias("src", "dst")
    )
    write_stage(
        collect_sorted_lists(adjacency_rows, ["src"], col("dst"), "dsts"),
        out_dir,
        ADJACENCY,
    )
