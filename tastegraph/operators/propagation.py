"""Iteratively propagate values along a fixed set of links, with one shuffle per step."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from tastegraph.session import bind_to_session, create_isolated_session, task_count
from tastegraph.sources.scratch import (
    Stored,
    checkpoint,
    get_checkpoint_root,
    checkpoint_dataframe,
    materialize,
)

# Maximum number of steps to recompute after losing an executor.
STEPS_PER_CHECKPOINT = 10


class GraphShape(NamedTuple):
    """Upper bounds on the total link count and the maximum out-degree."""

    links: int
    widest: int


class _Hubs(NamedTuple):
    sources: list
    links: DataFrame


class Propagation:
    """Cached links, partitioned and sorted by source. Create instances with ``propagation``.

    Steps run in the links' isolated session. Final results are bound back to the caller's session.
    """

    def __init__(
        self, caller_session: SparkSession, links: DataFrame, hubs: _Hubs | None
    ):
        self._caller = caller_session
        self._session = links.sparkSession
        self._links = links
        self._hubs = hubs
        self._steps = 0

    def send(self, values: DataFrame, key: str = "id", how: str = "inner") -> DataFrame:
        """Join each link to its source's values. Use ``how="left"`` to keep links with no matching values."""
        values = values.withColumnRenamed(key, "src")
        messages = self._links.join(values, "src", how)
        if self._hubs is None:
            return messages
        hub_values = values.filter(col("src").isin(self._hubs.sources))
        return messages.union(self._hubs.links.join(broadcast(hub_values), "src", how))

    def settle(
        self, result: DataFrame, last: bool = False, reused: bool = False
    ) -> DataFrame:
        """Finish a step, truncating its lineage so the query plan does not grow.

        The checkpoint is eager every few steps, on the last step, and if the result is ``reused``, as in hub lookups.
        """
        self._steps += 1
        eager = (
            last
            or reused
            or self._hubs is not None
            or self._steps % STEPS_PER_CHECKPOINT == 0
        )
        checkpointed = checkpoint_dataframe(
            bind_to_session(self._session, result), eager=eager
        )
        return bind_to_session(self._caller, checkpointed) if last else checkpointed

    def checkpoint(
        self, result: DataFrame, **totals: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a step's result and compute the aggregates in ``totals`` in the same pass."""
        checkpointed, metrics = checkpoint(
            bind_to_session(self._session, result), **totals
        )
        return bind_to_session(self._caller, checkpointed), metrics

    def materialize(self, result: DataFrame, **totals: Column) -> Stored:
        """Write a step's result to a scratch table and collect its statistics."""
        table = materialize(bind_to_session(self._session, result), **totals)
        return replace(table, frame=bind_to_session(self._caller, table.frame))


def _source_range_index(bounds: Sequence[int], offset: int = 0) -> Column:
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    lower = _source_range_index(bounds[:middle], offset)
    upper = _source_range_index(bounds[middle + 1 :], offset + middle + 1)
    return when(col("src") < bounds[middle], lower).otherwise(upper)


def _partition_by_source_range(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    return df.withColumn("_range", _source_range_index(bounds)).repartitionById(
        len(bounds) + 1, "_range"
    )


class _RangePartitionedPropagation(Propagation):
    """Cached links, range-partitioned by source and sorted by destination."""

    def __init__(
        self, caller_session: SparkSession, links: DataFrame, bounds: Sequence[int]
    ):
        super().__init__(caller_session, links, None)
        self._bounds = bounds

    def send(self, values: DataFrame, key: str = "id", how: str = "inner") -> DataFrame:
        """Like ``Propagation.send``, but builds a hash table from the values to preserve the links' sort order."""
        partitioned = _partition_by_source_range(
            bind_to_session(self._session, values).withColumnRenamed(key, "src"),
            self._bounds,
        )
        return self._links.join(
            partitioned.hint("shuffle_hash"), ["_range", "src"], how
        ).drop("_range")


@contextmanager
def propagation(
    links: DataFrame,
    shape: GraphShape | None = None,
    bounds: Sequence[int] | None = None,
) -> Iterator[Propagation]:
    """Partition and cache ``(src, dst, ...)`` links for iteration, and unpersist them on exit.

    Steps run in an isolated session where every shuffle has the same partition count as the links. Adaptive query
    execution is disabled because it would coalesce partitions. Values grouped by destination are therefore already
    co-partitioned with the links for the next step.

    High in-degree causes no skew because each task pre-aggregates its own rows. A hub is a source with more links than
    the average per task. Its links are spread across all tasks and its values are broadcast. There are fewer hubs than
    tasks, which bounds the broadcast size.

    For large values, such as sketches, ``bounds`` splits the sources into balanced ranges that keep sites together.
    Each task then has fewer destinations and merges their values in a streaming pass, without sorting them.
    """
    spark = links.sparkSession
    get_checkpoint_root(spark)
    degrees = links.groupBy("src").agg(count("*").alias("degree"))
    num_links, max_degree = (
        shape or degrees.agg(F.sum("degree"), F.max("degree")).first()
    )
    num_tasks = task_count(spark, num_links or 0)
    may_have_hubs = num_tasks > 1 and max_degree > num_links / num_tasks
    hub_ids = (
        [
            row.src
            for row in degrees.filter(col("degree") > num_links / num_tasks).collect()
        ]
        if may_have_hubs
        else []
    )
    session_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    if bounds:
        session_conf["spark.sql.requireAllClusterKeysForCoPartition"] = False
        session_conf["spark.sql.execution.useObjectHashAggregateExec"] = False
    links = bind_to_session(create_isolated_session(spark, session_conf), links)
    hubs = None
    with ExitStack() as stack:

        def persist_until_exit(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        if bounds:
            yield _RangePartitionedPropagation(
                spark,
                persist_until_exit(
                    _partition_by_source_range(links, bounds).sortWithinPartitions(
                        "dst"
                    )
                ),
                bounds,
            )
            return
        if hub_ids:
            is_hub_link = col("src").isin(hub_ids)
            links, hubs = links.filter(~is_hub_link), _Hubs(
                hub_ids,
                persist_until_exit(links.filter(is_hub_link).repartition(num_tasks)),
            )
        yield Propagation(
            spark,
            persist_until_exit(
                links.repartition(num_tasks, "src").sortWithinPartitions("src")
            ),
            hubs,
        )
