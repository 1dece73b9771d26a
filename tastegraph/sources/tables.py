"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet`` in a common data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegraph.sources.scratch import new_scratch_path
from tastegraph.sources.text_files import write_lines

LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id bigint, movie_id string, rating double, rated_at timestamp, received_at timestamp"
    ),
    "movies": "movie_id string, title string, release_year int, genres array<string>",
    "rec_requests": "request_id bigint, user_id bigint, k int, requested_at timestamp",
    "links": "src string, dst string, seen_at timestamp",
    "recrawls": "fetch_id bigint, page string, fetched_at timestamp, dsts array<string>",
    "start_ranks": "page string, start_rank double",
    "topic_pages": "topic string, page string",
    "rating_lines": LINES_SCHEMA,
    "history_lines": LINES_SCHEMA,
    "link_lines": LINES_SCHEMA,
    "rank_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def unpack_lines(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> str:
    """Export a table of raw lines to text files, unchanged, and return the output directory."""
    path = path or new_scratch_path(spark, name)
    write_lines(read_table(spark, data_dir, name), path)
    return path


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
