"""Shared test helpers."""

import contextlib
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastegraph.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, build_session
from tastegraph.sources.tables import SCHEMAS

# Used in place of a scale factor to select the edge-case tables from ``awkward_tables``.
EDGE_CASE_DATASET = "awkward"

# Thresholds low enough that a few hundred rows trigger the large-table code paths: no broadcasts, and hot keys split.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: 0,
    TASK_ROWS_KEY: 10_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def build_local_session(working_dir: Path) -> SparkSession:
    """Build a test SparkSession that exposes implicit dependencies on the environment.

    It uses a non-UTC time zone and starts in ``working_dir``, where its Python workers cannot import the package.
    """
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with contextlib.chdir(working_dir):
        spark = build_session("tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def parametrize_queries(*queries):
    """Parametrize a test to run on the ``result`` of each query."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def get_data_dir(scale: str) -> str:
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], scale))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if os.path.exists(f"{data_dir}/{table}.parquet"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in _to_arrow_table(data).to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(
    data: DataFrame | pa.Table, key_cols: str | Sequence[str], value_col: str
) -> dict:
    """Collect ``value_col`` into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    table = _to_arrow_table(data)
    keys = (
        table[key_cols].to_pylist()
        if isinstance(key_cols, str)
        else zip(*(table[name].to_pylist() for name in key_cols))
    )
    values_by_key = dict(zip(keys, table[value_col].to_pylist()))
    assert len(values_by_key) == len(table), "a key occurs twice"
    return values_by_key


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, using floating-point columns as the last sort keys."""
    sort_keys = {
        column.name: (
            pa.array(map(repr, table[column.name].to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else table[column.name]
        )
        for column in sorted(
            table.schema, key=lambda column: pa.types.is_floating(column.type)
        )
    }
    order = pa.table({**sort_keys, "_row": np.arange(len(table))}).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    return table.take(order["_row"])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error from summation order."""
    actual = _sort_table(_to_arrow_table(actual))
    expected = _sort_table(_to_arrow_table(expected))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-14,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name}: {mismatches[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect data transfer metrics for the Spark jobs run inside the block.

    The counter is populated on exit with shuffle write ``rows`` and ``bytes``, and result bytes sent ``to_driver``.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A stage may be missing from the status store, which evicts skipped stages first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(to_driver=stage.resultSize())


def write_lines(directory: Path, *lines: str, name: str = "input.txt") -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_lines_by_file(directory: str | Path) -> list[list[str]]:
    return [
        part_file.read_text(encoding="utf-8").split("\n")[:-1]
        for part_file in sorted(Path(directory).glob("part-*"))
    ]


def read_sorted_lines(directory: str | Path) -> list[str]:
    return sorted(line for lines in read_lines_by_file(directory) for line in lines)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every path under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}
