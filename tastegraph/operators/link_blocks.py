"""Block-partitioned iteration over a large link graph, exchanging arrays of values instead of rows.

A block is a range of page ids. Pages of the same site have adjacent ids, so most links stay within a block. Each step
shuffles only one number per external page that a block links to. Values for the block's own pages are not shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegraph.functions import parcels
from tastegraph.functions.block_kernels import Block, dealt, build_block_layout
from tastegraph.functions.numbers import unit_hash
from tastegraph.operators.propagation import STEPS_PER_CHECKPOINT, GraphShape
from tastegraph.session import (
    bind_to_session,
    create_isolated_session,
    task_count,
    task_rows,
)
from tastegraph.sources.scratch import Stored, checkpoint_rdd, materialize

SAMPLES_PER_BLOCK = 256

# Arrow batch size used when assigning rows to blocks.
SHUFFLE_BATCH_ROWS = 2**18

# Number of steps per Spark job. Only the last step stays cached after each job.
STEPS_PER_JOB = 5


def should_use_blocks(spark: SparkSession, shape: GraphShape) -> bool:
    """Return whether the graph needs multiple tasks and every source's out-links fit in a single task."""
    return task_count(spark, shape.links) > 1 and shape.widest <= task_rows(spark)


def compute_block_bounds(
    links: DataFrame, pages: DataFrame, shape: GraphShape
) -> list[int]:
    """Return the start id of each block after the first, roughly balancing the combined page and link counts."""
    num_rows = shape.links + pages.count()
    num_blocks = task_count(links.sparkSession, num_rows)
    endpoints = links.select("src", "dst").union(pages.select("id", "id"))
    sampled = endpoints.filter(
        unit_hash("src", "dst") * num_rows < SAMPLES_PER_BLOCK * num_blocks
    )
    sample_ids = sorted(row.src for row in sampled.collect())
    return sorted(
        {
            sample_ids[len(sample_ids) * block // num_blocks]
            for block in range(num_blocks)
            if sample_ids
        }
    )[1:]


def _partition_by_block(messages: RDD, num_blocks: int) -> RDD:
    """Key messages by block number and shuffle each to the partition with that index."""
    return messages.keyBy(lambda row: row["block"]).partitionBy(num_blocks, int)


def _shuffle_tables_to_blocks(
    spark: SparkSession, tables: list[tuple[str, DataFrame]], bounds: np.ndarray
) -> RDD:
    """Pack each table's rows into named messages and shuffle them to blocks by the id in the first column."""
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": SHUFFLE_BATCH_ROWS}
    )
    message_dfs = (
        bind_to_session(session, df).mapInArrow(
            partial(dealt, name=name, bounds=bounds), parcels.SCHEMA
        )
        for name, df in tables
    )
    return _partition_by_block(
        reduce(DataFrame.union, message_dfs).rdd.map(lambda row: row.asDict()),
        len(bounds) + 1,
    )


def _compute_block_responses(
    messages: RDD, handler: Callable[[pa.Table], pa.Table]
) -> RDD:
    """Apply ``handler`` to each block's messages and cache the responses, still keyed by the sending block."""
    outbox = messages.mapPartitions(
        lambda rows: parcels.process_block_messages(rows, handler),
        preservesPartitioning=True,
    )
    return outbox.persist(StorageLevel.MEMORY_AND_DISK)


def _exchange_messages(outbox: RDD, num_blocks: int) -> RDD:
    """Return each block's sent and received messages. Only cross-block messages are shuffled."""
    return outbox.union(
        _partition_by_block(
            outbox.values().filter(lambda row: row["sender"] != row["block"]),
            num_blocks,
        )
    )


class LinkBlocks:
    """Cached graph blocks, one per task, created by ``link_blocks``. An ``inbox`` holds the messages from one step.

    Blocks and inboxes are RDDs with the same partitioner, so their union needs no shuffle. A DataFrame loses its
    partitioning when its groups pass through Python, and would shuffle even a block's messages to itself.
    """

    def __init__(self, spark: SparkSession, cached_blocks: RDD, bounds: np.ndarray):
        self._spark = spark
        self._held = cached_blocks
        self._bounds = bounds
        self._count = len(bounds) + 1
        self._steps = 0
        self._cached: list[RDD] = []

    def step(
        self, kernel: Callable[[Block], list[parcels.BlockMessage]], inbox: RDD | None
    ) -> RDD:
        """Process every block's inbox with one shuffle. Recent responses are cached and periodically checkpointed."""
        is_first = inbox is None

        def handle_messages(messages: pa.Table) -> pa.Table:
            block = Block(messages, is_first)
            return parcels.pack_messages(block.number, kernel(block))

        outbox = _compute_block_responses(self._with(inbox), handle_messages)
        self._cached.append(outbox)
        self._steps += 1
        if should_checkpoint := self._steps % STEPS_PER_CHECKPOINT == 0:
            checkpoint_rdd(self._spark, outbox)
        if should_checkpoint or self._steps % STEPS_PER_JOB == 0:
            outbox.count()
            self.release_steps(keep=1)
        return _exchange_messages(outbox, self._count)

    def rows(
        self, kernel: Callable[[Block], pa.Table], inbox: RDD | None, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block and its inbox, and return the output as a DataFrame."""
        return self._rows(kernel, self._with(inbox), inbox is None, schema)

    def join(
        self,
        pages: DataFrame,
        kernel: Callable[[Block], pa.Table],
        inbox: RDD | None,
        schema: str,
    ) -> DataFrame:
        """Join the ``(id, ...)`` pages of all blocks by id to the output of ``rows``, which has one row per page.

        Only the pages are shuffled. The kernel output stays in its block, so each site's pages stay together.
        """
        block_data = self._with(inbox).union(
            _shuffle_tables_to_blocks(
                self._spark, [("descriptions", pages)], self._bounds
            )
        )
        joined_schema = StructType(
            pages.schema.fields + StructType.fromDDL(schema).fields[1:]
        )
        return self._rows(
            lambda block: block.described(kernel(block)),
            block_data,
            inbox is None,
            joined_schema,
        )

    def materialize(
        self, kernel: Callable[[Block], pa.Table], inbox: RDD | None, schema: str
    ) -> Stored:
        """Write the output of ``rows`` to a scratch table."""
        return materialize(self.rows(kernel, inbox, schema))

    def release_steps(self, keep: int = 0) -> None:
        """Unpersist the cached responses of all but the latest ``keep`` steps."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _with(self, inbox: RDD | None) -> RDD:
        return self._held if inbox is None else self._held.union(inbox)

    def _rows(
        self,
        kernel: Callable[[Block], pa.Table],
        block_data: RDD,
        is_first: bool,
        schema: StructType | str,
    ) -> DataFrame:
        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                yield from kernel(
                    Block(pa.Table.from_batches(batches), is_first)
                ).to_batches()

        received = block_data.mapPartitions(parcels.arrived)
        return self._spark.createDataFrame(received, parcels.SCHEMA).mapInArrow(
            apply_kernel, schema
        )


@contextmanager
def link_blocks(
    links: DataFrame, pages: DataFrame, shape: GraphShape, *values: DataFrame
) -> Iterator[LinkBlocks]:
    """Cache ``(id, ...)`` pages and the ``(src, dst, ...)`` links between them as blocks, and unpersist on exit.

    Additional columns must be numeric and non-null, and those on links must be counts. ``values`` are ``(id, ...)``
    tables of doubles that are added as page columns, defaulting to 0 for missing pages.
    """
    spark = links.sparkSession
    bounds = np.array(compute_block_bounds(links, pages, shape), np.int64)
    num_blocks = len(bounds) + 1
    value_cols = [name for table in values for name in table.columns[1:]]
    tables = [
        ("links", links),
        ("pages", pages),
        *(("values", table.fillna(0.0)) for table in values),
    ]
    by_block = _shuffle_tables_to_blocks(spark, tables, bounds)
    layouts = _compute_block_responses(
        by_block, lambda messages: build_block_layout(messages, bounds, value_cols)
    )
    cached_blocks = _exchange_messages(layouts, num_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks = LinkBlocks(spark, cached_blocks, bounds)
    try:
        cached_blocks.count()
        layouts.unpersist()
        yield blocks
    finally:
        blocks.release_steps()
        layouts.unpersist()
        cached_blocks.unpersist()
