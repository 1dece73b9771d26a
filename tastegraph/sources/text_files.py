"""Read and write directories of headerless UTF-8 text files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from tastegraph.sources import folders
from tastegraph.sources.formats import LineFormat
from tastegraph.sources.scratch import save_table

logger = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\ufeff"

# The fastest gzip level that keeps matching a repeated sequence regardless of how often it repeats.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


class MalformedInputError(ValueError):
    """Raised in strict mode, before anything is written, when an input contains a malformed line."""


@dataclass(frozen=True)
class Quarantine:
    """Destination for malformed input lines. If ``strict``, they raise an error instead."""

    path: str
    strict: bool = False

    @classmethod
    def beside(cls, output_dir: str, strict: bool = False) -> "Quarantine":
        """Return the quarantine for an output directory, located at ``<output_dir>.quarantine``."""
        return cls(f"{output_dir.rstrip('/')}.quarantine", strict)

    def take(self, invalid_rows: DataFrame) -> None:
        """Write invalid rows to a Parquet table, unless a previous attempt completed it. Raise on any if ``strict``."""
        if self.strict:
            if (example := invalid_rows.first()) is not None:
                raise MalformedInputError(f"bad input, for example {example.asDict()}")
        elif folders.prepare_output_if_incomplete(invalid_rows.sparkSession, self.path):
            logger.info(
                "%d rows quarantined in %s",
                save_table(invalid_rows, self.path).rows,
                self.path,
            )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a single ``line`` column."""
    return spark.read.schema("line string").text(path)


def is_compressed(records: DataFrame) -> bool:
    """Return whether any of the DataFrame's input files is gzipped."""
    return any(name.endswith(".gz") for name in records.inputFiles())


def write_lines(lines: DataFrame, path: str, compress: bool = False) -> None:
    """Write the ``line`` column to a new directory so that it round-trips through ``read_lines``.

    Readers strip a byte order mark at the start of a file, so an extra one is prepended if the first line has one.
    """
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    line = col("line")
    with_extra_bom = when(
        col("opens_file") & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    escaped_lines = lines.select(line, is_first_row.alias("opens_file")).select(
        with_extra_bom.otherwise(line)
    )
    escaped_lines.write.mode("errorifexists").options(
        maxRecordsPerFile=0, **(GZIP_OPTIONS if compress else {})
    ).text(path)


def read_input(
    spark: SparkSession, path: str, line_format: LineFormat, quarantine: Quarantine
) -> DataFrame:
    """Read external input files, quarantine malformed lines and return the valid records."""
    lines = read_lines(spark, path)
    quarantine.take(line_format.bad_lines(lines))
    return line_format.good_records(lines)


def read_stage(spark: SparkSession, path: str, line_format: LineFormat) -> DataFrame:
    """Read files written by a pipeline stage. A malformed line indicates corruption and fails the job that reads it."""
    return line_format.all_records(read_lines(spark, path))


def write_stage(
    records: DataFrame,
    path: str,
    line_format: LineFormat,
    sort: bool = False,
    compress: bool = False,
) -> None:
    """Write one line per record to a new directory. With ``sort``, each file is sorted by the format's key.

    With ``compress``, files are gzipped, which readers detect from the extension. Gzip is not splittable, so each
    file is then read by a single task.
    """
    folders.require_absent(records.sparkSession, path)
    if sort:
        records = records.sortWithinPartitions(line_format.grammar.key)
    write_lines(records.select(line_format.line.alias("line")), path, compress)
