"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tastegraph.functions.text import named
from tastegraph.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scratch tables", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tastegraph-", ignore_cleanup_errors=True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    return _register_for_cleanup(new_checkpoint_path(spark, prefix))


def _register_for_cleanup(path: str) -> str:
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(path)
    return path


@dataclass(frozen=True)
class Stored:
    """A materialized table, or a DataFrame derived from one, with upper bounds on row count and data size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    totals: dict[str, Any] = field(default_factory=dict)
    is_derived: bool = False

    def select(self, *columns: Column | str) -> "Stored":
        """Project existing columns or numeric values computed from them, keeping the same bounds."""
        return replace(self, frame=self.frame.select(*columns))

    def renamed(self, *names: str) -> "Stored":
        """Return the same table with its columns renamed."""
        return replace(self, frame=self.frame.toDF(*names))

    def derive(self, df: DataFrame) -> "Stored":
        """Propagate the bounds to a filter or aggregation of this table, which must not have more rows or bytes.

        This shows that a result derived from a small table is small without materializing it. The bounds may be
        very loose.
        """
        return replace(self, frame=df, is_derived=True)


def _estimate_byte_size(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)).cast("bigint") + 4
    if isinstance(data_type, StructType):
        return sum(
            _estimate_byte_size(value[struct_field.name], struct_field.dataType)
            for struct_field in data_type
        )
    base_size = lit(8).cast("bigint")
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            value,
            base_size,
            lambda acc, element: acc
            + _estimate_byte_size(element, data_type.elementType),
        )
        return coalesce(array_size, base_size)
    return base_size


def save_table(frame: DataFrame, path: str, **aggregates: Column) -> Stored:
    """Write a new Parquet table and read it back, collecting size statistics and ``aggregates`` during the write."""
    row_size = sum(
        _estimate_byte_size(named(column.name), column.dataType)
        for column in frame.schema
    )
    metric_exprs = {"_rows": count("*"), "_size": F.sum(row_size), **aggregates}
    observation = Observation()
    observed = frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed.write.mode("errorifexists").parquet(path)
    metrics = dict(observation.get)
    saved = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return Stored(saved, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics)


def saved_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the Parquet table at ``path``, building and writing it first unless a previous run completed it."""
    return (
        save_table(build(), path).frame
        if folders.prepare_output_if_incomplete(spark, path)
        else spark.read.parquet(path)
    )


def materialize(frame: DataFrame, **aggregates: Column) -> Stored:
    """Write a DataFrame to a scratch table to truncate its lineage and collect statistics."""
    return save_table(
        frame, new_scratch_path(frame.sparkSession, "table"), **aggregates
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables, directories and checkpoints created inside the block.

    DataFrames that depend on them must be written or collected before the block exits.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            file_system, hadoop_path = folders.get_fs_and_path(spark, path)
            file_system.delete(hadoop_path, True)


def ensure_materialized(table: DataFrame | Stored) -> Stored:
    """Materialize a table unless it is already a ``Stored``."""
    return table if isinstance(table, Stored) else materialize(table)


def checkpoint_dataframe(frame: DataFrame, eager: bool = True) -> DataFrame:
    """Take a reliable checkpoint, which preserves partitioning: immediately if ``eager``, else on the first action."""
    root = get_checkpoint_root(frame.sparkSession)
    checkpointed = frame.checkpoint(eager)
    _register_for_cleanup(f"{root}/rdd-{checkpointed._jdf.logicalPlan().rdd().id()}")
    return checkpointed


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Mark an RDD for reliable checkpointing once an action has computed it."""
    _register_for_cleanup(f"{get_checkpoint_root(spark)}/rdd-{rdd.id()}")
    rdd.checkpoint()


def checkpoint(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint eagerly to truncate the lineage, computing ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint_dataframe(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get
