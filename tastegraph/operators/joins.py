"""Skew-resistant equi-joins that stay balanced when one key accounts for a large fraction of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    xxhash64,
)

from tastegraph.functions.numbers import hash_bucket, explode_buckets
from tastegraph.session import get_broadcast_limit, task_count
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

# Per-row overhead in a broadcast hash table, on top of the row's values.
HASHED_ROW_BYTES = 64

# Tiles are smaller than one task's workload because hash partitioning assigns several to the same task.
TILES_PER_TASK = 4

# Computing which tiles need each row costs about as much as replicating both tables this many times.
SMALL_REPLICATION_FACTOR = 4


class JoinLoad(NamedTuple):
    """The sum and maximum of ``key_work`` across all join keys."""

    total: float
    largest: float


def key_work(left_count: Column, right_count: Column) -> Column:
    """Return the number of input plus output rows for a join key, given its row count on each side."""
    return left_count.cast("double") * right_count + left_count + right_count


def fits_broadcast(table: Stored, share: float = 1.0) -> bool:
    """Return whether the estimated hash table size fits within the fraction ``share`` of the broadcast limit."""
    return table.size + HASHED_ROW_BYTES * table.rows <= share * get_broadcast_limit(
        table.frame.sparkSession
    )


def refine_size_bounds(table: DataFrame | Stored) -> Stored:
    """Return the table with size bounds tight enough to decide on a broadcast, materializing it if necessary."""
    table = ensure_materialized(table)
    return (
        materialize(table.frame)
        if table.is_derived and not fits_broadcast(table)
        else table
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    share: float = 1.0,
) -> DataFrame:
    """Join to a lookup table by broadcast if it is known to fit, otherwise by ``tiled_join``, which scans ``df`` twice.

    Broadcasts pass through the driver, so each table in a series of joins gets only a ``share`` of the limit.
    """
    table = refine_size_bounds(table)
    if fits_broadcast(table, share):
        return df.join(broadcast(table.frame), list(on), how)
    return tiled_join(df, table.frame, on, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    load: JoinLoad | None = None,
) -> DataFrame:
    """Run a shuffle join that sizes its partitions by output row count and salts hot keys into tiles.

    A key is hot if its work exceeds the average per task. Its left rows are salted across the rows of a grid and its
    right rows across the columns, so every match lands in exactly one tile. There are fewer hot keys than tasks,
    which bounds the size of the broadcast grid table.

    The salt is a hash of the row's values, so exact duplicates should be aggregated into counts first. Both sides are
    scanned twice unless the caller provides ``load`` and no key is hot. Join key types must match on both sides.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"the key columns {list(on)} must have the same types on both sides"
        )
    key_hash = xxhash64(*on).alias("_key")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    key_counts = tagged_keys.groupBy("_key").agg(
        count_if("is_left").cast("double").alias("left"),
        count_if(~col("is_left")).cast("double").alias("right"),
    )
    work = key_work(col("left"), col("right"))
    total_work, max_work = load or key_counts.agg(F.sum(work), F.max(work)).first()
    num_tasks = task_count(left.sparkSession, total_work or 0)
    join_keys = list(on)
    if num_tasks > 1 and max_work > total_work / num_tasks:
        num_tiles = ceil(TILES_PER_TASK * work / (total_work / num_tasks))
        # Square tiles minimize replication. Only an inner join can split a left row's matches across tiles.
        square_cols = ceil(sqrt(num_tiles * col("right") / greatest("left", lit(1.0))))
        grid_cols = (
            greatest(least(square_cols, num_tiles), lit(1))
            if how == "inner"
            else lit(1)
        )
        hot_keys = key_counts.filter(work > total_work / num_tasks)
        grids = materialize(
            hot_keys.select(
                "_key",
                ceil(num_tiles / grid_cols).alias("_down"),
                grid_cols.alias("_across"),
            )
        ).frame
        left = _salt_and_replicate(
            left.select("*", key_hash), grids, "_down", "_across"
        )
        right = _salt_and_replicate(
            right.select("*", key_hash), grids, "_across", "_down"
        )
        join_keys += ["_down", "_across"]
    joined = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys).hint("merge"), join_keys, how
    )
    return joined.drop("_down", "_across")


def lookup_join_with_counts(
    df: DataFrame, table: Stored, key: str, key_count: Column
) -> DataFrame:
    """Run an inner ``lookup_join`` that scans ``df`` once, using the table's approximate ``key_count`` for each key.

    Keys with more rows than fit in one tile are salted across several. There are fewer such keys than tiles.
    """
    if fits_broadcast(table := refine_size_bounds(table)):
        return df.join(broadcast(table.frame), key)
    total_rows = table.frame.agg(F.sum(key_count)).first()[0] or 1
    num_tasks = task_count(df.sparkSession, total_rows)
    join_keys = [key, "_tile"]
    num_tiles = greatest(
        ceil(key_count / total_rows * (TILES_PER_TASK * num_tasks)), lit(1)
    )
    hot_keys = table.frame.filter(num_tiles > 1).select(key, num_tiles.alias("_tile"))
    salted = df.join(broadcast(hot_keys), key, "left").fillna(1, ["_tile"])
    salted = salted.withColumn("_tile", hash_bucket(col("_tile"), *df.columns))
    replicated = table.frame.withColumn("_tile", explode_buckets(num_tiles))
    return (
        salted.repartition(num_tasks, *join_keys)
        .join(replicated.repartition(num_tasks, *join_keys).hint("merge"), join_keys)
        .drop("_tile")
    )


def prefiltered_join(
    large_df: DataFrame, small_table: DataFrame | Stored, on: Sequence[str]
) -> DataFrame:
    """Join a large DataFrame to a smaller table that may have several rows per key.

    A semi-join drops unmatched rows first, broadcasting the distinct keys if they fit.
    """
    small_table = ensure_materialized(small_table)
    matched = lookup_join(
        large_df,
        small_table.derive(small_table.frame.select(*on).distinct()),
        on,
        "left_semi",
    )
    return tiled_join(matched, small_table.frame, on)


def replicate_to_tiles(
    df: DataFrame,
    key_buckets: DataFrame,
    num_buckets: Column | int,
    replication_factor: float,
) -> DataFrame:
    """Replicate one side of a tiled product across the other side's ``num_buckets`` buckets.

    ``key_buckets`` lists the buckets that need each key: the key columns, then the bucket column. Rows are sent only
    to those buckets unless full replication is cheaper. ``replication_factor`` is the fully replicated row count
    divided by the combined row count of both sides.
    """
    *key_cols, bucket_col = key_buckets.columns
    if replication_factor <= SMALL_REPLICATION_FACTOR:
        return df.withColumn(bucket_col, explode_buckets(num_buckets))
    return tiled_join(df, materialize(key_buckets).frame, key_cols)


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt each row along the ``salt_col`` axis of its key's grid and replicate it along the ``replica_col`` axis."""
    salted = df.join(broadcast(grids), "_key", "left").fillna(
        1, [salt_col, replica_col]
    )
    salted = salted.withColumn(salt_col, hash_bucket(col(salt_col), *df.columns))
    return salted.withColumn(replica_col, explode_buckets(col(replica_col))).drop(
        "_key"
    )
