"""Cluster scalability tests: balanced partitions, broadcast size checks, bounded plan depth and executor loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from tastegraph.operators import pagerank
from tastegraph.operators.cooccurrence import item_pairs
from tastegraph.operators.graph import Graph
from tastegraph.operators.groups import number_rows, top_k
from tastegraph.operators.joins import lookup_join, tiled_join
from tastegraph.operators.propagation import STEPS_PER_CHECKPOINT, propagation
from tastegraph.plans import recommendations
from tastegraph.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    settings,
    task_count,
    task_rows,
)
from tastegraph.sources.scratch import (
    get_checkpoint_root,
    materialize,
    save_table,
    scratch_scope,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def many_tasks(spark):
    with settings(spark, {TASK_ROWS_KEY: 2_000}):
        yield


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_tiled_join_matches_regular_join(spark, many_tasks, how):
    left = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id % 800 AS one"
    )
    right = spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS other")
    assert_same_rows(
        tiled_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_tiled_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        tiled_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_heavy_user_pairs_are_balanced_across_partitions(spark, many_tasks):
    ratings = spark.range(750).selectExpr(
        "if(id < 250, 0, id) AS user_id", "id AS movie_id"
    )
    assert largest_task_share(item_pairs(ratings)) < 0.15


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_large_lookup_join_balances_hot_key_across_partitions(spark, many_tasks, hot):
    df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS id", "id AS value"
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        assert (
            largest_task_share(lookup_join(df, spark.range(10_000), ["id"], "left"))
            < 0.15
        )


def test_broadcast_threshold_uses_measured_size_not_file_size(spark):
    """The long strings are identical, so they compress to a tiny file."""
    tables = {
        width: spark.range(100).withColumn("text", repeat(lit("x"), width))
        for width in (10, 10_000)
    }
    with settings(spark, {BROADCAST_BYTES_KEY: 100_000}):
        plans = {
            width: get_physical_plan(lookup_join(spark.range(5), table, ["id"]))
            for width, table in tables.items()
        }
    assert "BroadcastHashJoin" in plans[10] and "Broadcast" not in plans[10_000]


@pytest.mark.parametrize("by", [["key"], []], ids=["hot group", "whole table"])
def test_range_partitioned_row_numbers_match_window_function(spark, many_tasks, by):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 7, id % 50) AS key", "xxhash64(id) AS value"
    )
    window = Window.partitionBy(*by)
    expected = {
        "position": row_number().over(window.orderBy(desc("value"))),
        "group_size": count("*").over(window),
    }
    assert_same_rows(number_rows(df, by, [desc("value")]), df.withColumns(expected))


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k(spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_top_k_uses_range_partitioning_for_large_k(spark, many_tasks):
    top_rows = top_k(spark.range(0, 20_000, 1, 8), [], [desc("id")], 15_000)
    assert collect_sorted_rows(top_rows) == [
        (row_id, 20_000 - row_id) for row_id in range(5_000, 20_000)
    ]
    assert largest_task_share(top_rows) < 0.3


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        scan = get_physical_plan(
            recommendations.dedupe_ratings(spark, get_data_dir("sf0.001"))
        ).split("FileScan")[1]
    assert "IsNotNull(user_id)" in scan and "received_at" not in scan


def build_ring_and_hub_graphs(spark, num_pages: int):
    ring = spark.range(num_pages).selectExpr(
        "id AS src", f"(id + 1) % {num_pages} AS dst"
    )
    return ring, ring.union(
        spark.range(2, num_pages).selectExpr("0L AS src", "id AS dst")
    )


def sum_incoming_values(propagator, values):
    return (
        propagator.send(values)
        .groupBy(col("dst").alias("id"))
        .agg(F.sum("value").alias("value"))
    )


def count_shuffles(df) -> int:
    """Count the shuffles in the physical plan, excluding those that produced its cached inputs."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sum(node.nodeName() == "Exchange" for node in nodes)


def test_hub_links_are_balanced_across_partitions(spark, many_tasks):
    _, links = build_ring_and_hub_graphs(spark, 20_000)
    with propagation(links) as propagator:
        messages = propagator.send(spark.range(20_000).withColumn("value", col("id")))
        assert_same_rows(messages, links.withColumn("value", col("src")))
        assert largest_task_share(messages) < 0.2


@pytest.mark.parametrize("teleporting", [False, True], ids=["ring", "teleporting"])
def test_propagation_shuffles_once_per_step_and_preserves_session_state(
    spark, many_tasks, teleporting
):
    transitions = build_ring_and_hub_graphs(spark, 14_000)[0]
    shape = None
    if teleporting:
        graph = Graph.of(transitions)
        transitions, shape = pagerank._teleport_transitions(
            graph, {"value": 0.2}, pagerank._uniform_vector(graph, ["value"])
        )
        assert task_count(spark, shape.links) >= 20
    original_conf = dict(spark.conf.getAll)
    with propagation(transitions, shape) as propagator:
        values = propagator.settle(
            sum_incoming_values(
                propagator, transitions.selectExpr("src AS id", "1 AS value").distinct()
            )
        )
        for _ in range(3 if teleporting else STEPS_PER_CHECKPOINT + 2):
            next_values = sum_incoming_values(propagator, values)
            assert count_shuffles(next_values) == 1
            values = propagator.settle(next_values)
        assert dict(spark.conf.getAll) == original_conf
        assert propagator.settle(values, last=True).sparkSession is spark
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_task_count_scales_with_row_count(spark):
    assert task_count(spark, 10**12) >= 10**12 / task_rows(spark)


def simulate_executor_loss(spark):
    """Discard all executor state by removing cached blocks and unregistering shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    shuffles = spark_env.mapOutputTracker().shuffleStatuses().values().iterator()
    while shuffles.hasNext():
        shuffles.next().removeOutputsOnExecutor(spark_env.executorId())


def test_propagation_recovers_from_loss_of_all_executors(spark):
    ring, _ = build_ring_and_hub_graphs(spark, 50)
    values = spark.range(50).withColumn("value", col("id"))
    with propagation(ring) as propagator:
        for step in range(1, 26):
            values = propagator.settle(
                sum_incoming_values(propagator, values), last=step == 25
            )
            if step % 6 == 0:
                simulate_executor_loss(spark)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(values) == [
        (page, (page - 25) % 50) for page in range(50)
    ]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark, tmp_path):
    def table_exists(table) -> bool:
        return Path(urlparse(table.frame.inputFiles()[0]).path).exists()

    preexisting = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped = materialize(spark.range(3))
        output = save_table(spark.range(3), f"{tmp_path}/output")
    assert (table_exists(preexisting), table_exists(scoped), table_exists(output)) == (
        True,
        False,
        True,
    )


def test_table_stats_handle_special_characters_in_column_names(spark):
    table = materialize(
        spark.range(3)
        .selectExpr("id", "'ab'", "struct(id)")
        .toDF("meta.url", "a `b`", "c d")
    )
    assert (table.frame.columns, table.rows, table.size) == (
        ["meta.url", "a `b`", "c d"],
        3,
        66,
    )
