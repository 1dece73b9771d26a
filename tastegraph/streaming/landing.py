"""File-based streaming sources for the input tables."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegraph.session import settings, task_count
from tastegraph.sources import folders
from tastegraph.sources.tables import LINES_SCHEMA, SCHEMAS, read_table


@dataclass(frozen=True)
class Landing:
    """Location of a table's incoming files: text for tables of raw lines, and Parquet for all others.

    ``folder`` is polled once per ``interval`` or, without one, until all available files are processed. If no folder
    is set, the input table is copied unchanged to a landing directory and read in about ``batches`` micro-batches.
    """

    folder: str | None = None
    interval: str | None = None
    batches: int = 3

    @contextmanager
    def open(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        out_dir: str,
        row_cost: int = 1,
    ) -> Iterator[DataFrame]:
        """Yield the streaming DataFrame. Its query must be started inside the ``with`` block.

        ``row_cost`` is the job's cost per row relative to a plain row, used to size the shuffle partition count.
        """
        file_format, schema = (
            ("text", "line string")
            if SCHEMAS[table_name] == LINES_SCHEMA
            else ("parquet", SCHEMAS[table_name])
        )
        reader = spark.readStream.format(file_format).schema(schema)
        if self.folder:
            yield reader.load(self.folder)
            return

        df = read_table(spark, data_dir, table_name).drop("line_id")
        landing_dir = f"{out_dir}/landing"
        row_count = df.count()
        if folders.prepare_output_if_incomplete(spark, landing_dir):
            df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / self.batches)
            ).format(file_format).save(landing_dir)
        file_count = len(
            spark.read.format(file_format).schema(schema).load(landing_dir).inputFiles()
        )
        # The number of state partitions is fixed when a stream first starts, so derive it from the known input size.
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": task_count(spark, row_cost * row_count)},
        ):
            yield reader.option(
                "maxFilesPerTrigger", max(1, round(file_count / self.batches))
            ).load(landing_dir)


BACKFILL = Landing()
