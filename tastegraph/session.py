"""SparkSession helpers, scoped config overrides and the task sizing rules shared by all operators."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_KEY = "spark.tastegraph.taskRows"
BROADCAST_BYTES_KEY = "spark.tastegraph.broadcastBytes"

DEFAULT_TASK_ROWS = 4_000_000
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Smallest fraction of a full task that is worth scheduling separately on an idle core.
MIN_TASK_FRACTION = 1 / 64


def build_session(
    name: str, master: str | None = None, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every expression slows down jobs that build one plan per iteration.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Let iterations with the same plan structure reuse compiled code from the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config within a ``with`` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, values: Mapping[str, object]
) -> SparkSession:
    """Create a session with an isolated copy of the config plus overrides, sharing the SparkContext and cache."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Some configs are application-wide and cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to ``spark``, so that session's config applies to it."""
    if df.sparkSession is spark:
        return df
    # A global temp view would also work, but it initializes the catalog and dropping it would uncache the caller's data.
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks to use for processing ``num_rows`` rows.

    Spark sizes a stage by its input bytes. Stages that fan out rows or run dozens of times are sized by the number
    of rows they process instead.
    """
    full_tasks = num_rows / task_rows(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if full_tasks <= num_cores:
        return max(1, min(num_cores, math.ceil(full_tasks / MIN_TASK_FRACTION)))
    return math.ceil(full_tasks / num_cores) * num_cores
