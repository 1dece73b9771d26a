"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from tastegraph.functions.text import named
from tastegraph.llm.arrays import SLICE_BYTES
from tastegraph.operators.joins import fits_broadcast
from tastegraph.session import bind_to_session, create_isolated_session
from tastegraph.sources.scratch import Stored, materialize

FINGERPRINT_COLUMNS = ["print_high", "print_low"]

# Each group must fit in a Python worker's memory. Using several groups per task reduces hash partitioning skew.
GROUP_BYTES = 8 * 2**20
GROUPS_PER_TASK = 4


def fingerprint(value_col: str) -> list[Column]:
    """Return a 128-bit hash as ``FINGERPRINT_COLUMNS``. Collisions are unlikely even among a trillion values."""
    return [
        xxhash64(lit(seed), value_col).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def join_by_id(df: DataFrame, lookup: Stored, key: str, how: str) -> DataFrame:
    """Join wide rows to a lookup table, broadcasting it to avoid a shuffle if its measured size is small enough."""
    return df.join(
        broadcast(lookup.frame) if fits_broadcast(lookup) else lookup.frame, key, how
    )


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Cast the id to ``bigint``, drop null ids, and keep the greatest row per id, comparing orderable columns.

    Only the ids are shuffled to detect duplicates, and only the duplicate rows are shuffled to resolve them.
    """
    df = df.withColumn(key, col(key).cast("bigint")).filter(isnotnull(key))
    duplicate_ids = materialize(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if not duplicate_ids.rows:
        return df
    orderable_cols = [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    max_row = max_by(struct("*"), struct(*orderable_cols)).alias("row")
    resolved_df = (
        join_by_id(df, duplicate_ids, key, "left_semi").groupBy(key).agg(max_row)
    )
    return join_by_id(df, duplicate_ids, key, "left_anti").unionByName(
        resolved_df.select("row.*")
    )


def find_duplicate_groups(fingerprints: DataFrame, key: str) -> Stored:
    """Return ``(key, original, copies)`` for rows with a duplicate fingerprint, giving their group's min id and size."""
    groups = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(key).alias("original"), F.count("*").alias("copies")
    )
    # AQE only splits a skewed join key if there is no aggregate between the join and its shuffles.
    groups = materialize(groups.filter(col("copies") > 1)).frame
    return materialize(
        fingerprints.join(groups, FINGERPRINT_COLUMNS).select(key, "original", "copies")
    )


def log2_sqrt(count: int) -> int:
    """Approximate ``log2(sqrt(count))``, the log of a suitable bucket size for ``add_exclusive_prefix_sum``."""
    return count.bit_length() // 2 + 1


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in each group. Scales to any group size.

    ``bucket`` must be non-decreasing in ``order_cols`` order. Buckets are summed independently, and only their totals
    are combined per group. The input is scanned twice, and ``group_cols`` must not contain nulls.
    """
    keys = [*group_cols, "_piece"]
    df = df.withColumn("_piece", bucket)
    bucket_sums = df.groupBy(*keys).agg(F.sum(value_col).alias("_sum"))
    running_total = F.sum("_sum").over(
        Window.partitionBy(*group_cols).orderBy("_piece")
    )
    bucket_offsets = bucket_sums.select(
        *keys, (running_total - col("_sum")).alias("before")
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("before") + F.sum(value_col).over(bucket_window) - col(value_col)
    return df.join(bucket_offsets, keys).withColumn("before", prefix_sum).drop("_piece")


def with_small_arrow_batches(df: DataFrame, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Bind ``df`` to an isolated session that limits Arrow batches sent to Python to about ``max_bytes``.

    This keeps JVM and Python buffers small. It does not affect results, since tasks slice their batches anyway.
    """
    return bind_to_session(
        create_isolated_session(
            df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": max_bytes}
        ),
        df,
    )


def materialize_in_small_batches(df: DataFrame, **aggregates: Column) -> Stored:
    """Materialize ``df`` to a scratch table using small Arrow batches, and bind the result to the original session."""
    table = materialize(with_small_arrow_batches(df), **aggregates)
    return replace(table, frame=bind_to_session(df.sparkSession, table.frame))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_group_count(spark: SparkSession, total_bytes: float) -> int:
    """Estimate how many groups to split ``total_bytes`` of data into for ``apply_to_groups``."""
    return max(
        GROUPS_PER_TASK * _shuffle_partitions(spark),
        math.ceil(total_bytes / GROUP_BYTES),
    )


def apply_to_groups(
    df: DataFrame, key: str, num_groups: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each group's Arrow table, repartitioning if the estimated ``num_groups`` needs more tasks."""
    num_partitions = num_groups // GROUPS_PER_TASK
    if num_partitions > _shuffle_partitions(df.sparkSession):
        df = df.repartition(num_partitions, key)
    return df.groupBy(key).applyInArrow(func, schema)
