"""Skew-tolerant ranking, running totals and list aggregation within groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tastegraph.session import task_count
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# Maps each supported aggregate to the function that merges two partial results. All have 0 as their identity.
AGGREGATE_COMBINERS = {
    F.sum: lambda a, b: a + b,
    bit_or: lambda a, b: a.bitwiseOR(b),
    bit_xor: lambda a, b: a.bitwiseXOR(b),
}


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark limits each group to ``k`` rows per task before the shuffle, but only up to ``windowGroupLimitThreshold``.
    For larger ``k``, this falls back to ``number_rows``, which range-partitions large groups.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_rows(df.drop("position"), keys, order_by).drop("group_size")
    return ranked.filter(col("position") <= k).withColumn(
        "position", col("position").cast("int")
    )


def number_rows(
    df: DataFrame | Stored, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    If any group exceeds the average rows per task, the table is range-partitioned and each partition numbers its own
    rows. Only the per-partition counts are combined across a group, to compute offsets.
    """
    table = ensure_materialized(df)
    num_tasks = task_count(table.frame.sparkSession, table.rows)
    group_window = Window.partitionBy(*keys)
    if (
        num_tasks == 1
        or table.frame.groupBy(*keys).count().agg(F.max("count")).first()[0]
        <= table.rows / num_tasks
    ):
        position = row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        return table.frame.withColumns(
            {"position": position, "group_size": count("*").over(group_window)}
        )

    partitioned = table.frame.repartitionByRange(
        num_tasks, *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(id_columns)).frame
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offsets = partition_stats.select(
        *keys,
        "_range",
        (F.sum("rows").over(group_window.orderBy("_range")) - col("last")).alias(
            "_offset"
        ),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    position = (col("_serial") + col("_offset")).alias("position")
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *table.frame.columns, position, "group_size"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    num_partitions: int = 1,
) -> DataFrame:
    """Add cumulative aggregates within each group, up to and including the current row.

    ``aggs`` maps each output column to an aggregate from ``AGGREGATE_COMBINERS`` and its input. For groups too large
    for one task, set ``num_partitions`` to range-partition the table, so that only per-partition totals are combined
    across a group. ``order_by`` must have no ties, and ``keys`` must have no nulls.
    """
    if num_partitions == 1:
        running_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggs.items()
            }
        )
    partition_keys = [*keys, "_range"]
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).frame
    partials = partitioned.groupBy(*partition_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        coalesce(agg_fn(name).over(preceding_window), lit(0)).alias(name)
        for name, (agg_fn, _) in aggs.items()
    )
    with_offsets = partitioned.join(
        partials.select(*partition_keys, struct(*offsets).alias("_carried")),
        partition_keys,
    )
    combined = {
        name: AGGREGATE_COMBINERS[agg_fn](col(name), col("_carried")[name])
        for name, (agg_fn, _) in aggs.items()
    }
    return (
        running_totals(with_offsets, partition_keys, order_by, aggs)
        .withColumns(combined)
        .drop("_range", "_carried")
    )


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Collect one sorted list per key, keeping duplicates and dropping nulls, for outputs that require the full list.

    Duplicates are pre-aggregated into counts, shuffled as a single row, and expanded only in the final list.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").cast("int").alias("times")
    )
    runs = sort_array(collect_list(when(isnotnull("value"), struct("value", "times"))))
    sorted_values = flatten(
        transform(runs, lambda run: array_repeat(run.value, run.times))
    )
    return value_counts.groupBy(*keys).agg(sorted_values.alias(name))
