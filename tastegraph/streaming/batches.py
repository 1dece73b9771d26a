"""Helpers for starting and awaiting streaming queries.

Every job takes a checkpoint directory and a trigger ``interval`` such as ``"1 minute"``. Without an interval, it
processes all available input and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastegraph.incremental.versioned import VersionedTable
from tastegraph.session import settings
from tastegraph.sources.scratch import scratch_scope

# State is unbounded without a watermark, so store it on disk and upload only the changelog with each batch.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_parquet(
    stream: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return (
        _build_stream_writer(stream, checkpoint_dir, interval)
        .format("parquet")
        .start(path)
    )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[str, DataFrame], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` with the name and the new or updated rows of each micro-batch.

    After a restart, the last batch may be replayed under the same name. Names include the checkpoint's query ID, so a
    new stream is never mistaken for a replay. Scratch tables are deleted at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            batch_fn(f"{stream_id}-{batch_id}", batch_df)

    with settings(stream.sparkSession, ROCKSDB_STATE_CONF):
        return (
            _build_stream_writer(stream, checkpoint_dir, interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def get_stream_id(batch_name: str) -> str:
    """Extract the stream ID from a batch name."""
    return batch_name.rpartition("-")[0]


def commit_batch_summaries(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Commit a summary of the rows updated by each micro-batch of a stateful stream."""

    def commit_batch(batch_name: str, batch_df: DataFrame) -> None:
        if not table.commit(batch_name, summarize(batch_df)):
            # The batch is already committed, but Spark only updates its state store when the rows are evaluated.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(stream, commit_batch, checkpoint_dir, interval)


def aggregate_with_new_key_flag(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each batch, with running ``aggregates``. ``is_new`` is true in the key's first batch.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle, so a hot key cannot overload one task.
    In a streaming query, ``current_timestamp`` is the batch timestamp and does not change when the batch is replayed.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    return timestamped.groupBy(*key_columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("is_new"), *aggregates
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
