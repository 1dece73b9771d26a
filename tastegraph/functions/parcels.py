"""Block messages: columns serialized into a single row for a shuffle, instead of one row per value."""

import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "block int, name string, sender int, data binary"
_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "name": pa.string(),
        "sender": pa.int32(),
        "data": pa.binary(),
    }
)

Columns = dict[str, np.ndarray]
BlockMessage = tuple[int, str, Columns | pa.RecordBatch]


def _serialize_columns(columns: Columns | pa.RecordBatch) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def deserialize_columns(data: bytes | pa.Buffer) -> Columns:
    """Deserialize a message's ``data`` into read-only columns."""
    batch = _deserialize_batch(data)
    return {name: batch[name].to_numpy() for name in batch.schema.names}


def pack_messages(sender: int, messages: Iterable[BlockMessage]) -> pa.Table:
    """Serialize each ``(destination block, name, columns)`` message into one row of ``SCHEMA``."""
    rows = [
        {
            "block": dst_block,
            "name": name,
            "sender": sender,
            "data": _serialize_columns(columns),
        }
        for dst_block, name, columns in messages
    ]
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def arrived(keyed: Iterable[tuple[int, dict]]) -> list[dict]:
    """Given rows keyed by their current block, return those addressed to that block."""
    return [row for block_id, row in keyed if row["block"] == block_id]


def process_block_messages(
    keyed: Iterable[tuple[int, dict]], handler: Callable[[pa.Table], pa.Table]
) -> list[tuple[int, dict]]:
    """Apply ``handler`` to a block's incoming messages, if any, and key the output by that block."""
    inbox = pa.Table.from_pylist(arrived(keyed), _ARROW_SCHEMA)
    return (
        [(row["sender"], row) for row in handler(inbox).to_pylist()]
        if len(inbox)
        else []
    )


def unpack_messages(messages: pa.Table, name: str) -> list[tuple[int, Columns]]:
    """Return ``(sender, columns)`` for each message with the given name, sorted by sender."""
    rows = zip(
        messages["name"].to_pylist(), messages["sender"].to_pylist(), messages["data"]
    )
    matched = [
        (sender, deserialize_columns(data.as_buffer()))
        for message_name, sender, data in rows
        if message_name == name
    ]
    return sorted(matched, key=lambda message: message[0])


def concat_messages(messages: pa.Table, name: str) -> Columns:
    """Concatenate the messages with the given name in sender order. Return an empty dict if none match."""
    parts = [columns for _, columns in unpack_messages(messages, name)]
    return {
        column: np.concatenate([part[column] for part in parts])
        for column in (parts[0] if parts else ())
    }


def messages_to_table(messages: pa.Table, name: str) -> pa.Table:
    """Combine the messages with the given name into a table. Requires at least one; supports strings and nulls."""
    rows = zip(messages["name"].to_pylist(), messages["data"])
    return pa.Table.from_batches(
        [
            _deserialize_batch(data.as_buffer())
            for message_name, data in rows
            if message_name == name
        ]
    )


def take_rows(columns: Columns, indices: np.ndarray | slice) -> Columns:
    """Select the given rows from every column."""
    return {name: values[indices] for name, values in columns.items()}
