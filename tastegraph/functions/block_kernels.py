"""Kernels for one link graph block: the pages in an id range and their out-links as a sparse matrix."""

import sys
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastegraph.functions.parcels import (
    Columns,
    BlockMessage,
    messages_to_table,
    concat_messages,
    pack_messages,
    take_rows,
    unpack_messages,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dealt(
    batches: Iterator[pa.RecordBatch], name: str, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Range-partition rows by the id in the first column and yield them as block messages."""
    for batch in batches:
        ids = batch[0].to_numpy()
        order = np.argsort(ids)
        partitions = enumerate(np.split(order, np.searchsorted(ids[order], bounds)))
        yield from pack_messages(
            0,
            (
                (block, name, batch.take(rows))
                for block, rows in partitions
                if len(rows)
            ),
        ).to_batches()


def build_block_layout(
    rows: pa.Table, bounds: np.ndarray, value_names: Sequence[str]
) -> pa.Table:
    """Build a ``Block``'s state from its pages, values and links, and send other blocks the page ids it links to."""
    block_id, pages = rows["block"][0].as_py(), concat_messages(rows, "pages")
    pages = take_rows(pages, np.argsort(pages["id"])) | {
        name: np.zeros(len(pages["id"])) for name in value_names
    }
    ids, links = pages["id"], concat_messages(rows, "links") or dict.fromkeys(
        ("src", "dst"), np.empty(0, np.int64)
    )
    for _, values in unpack_messages(rows, "values"):
        indices = np.searchsorted(ids[:-1], values["id"])
        is_known_page = ids[indices] == values.pop("id")
        for name, column in values.items():
            pages[name][indices[is_known_page]] = column[is_known_page]

    source_idx = np.searchsorted(ids, links.pop("src"))
    target_ids, target_idx = np.unique(
        np.concatenate([links.pop("dst"), ids]), return_inverse=True
    )
    links["target"], pages["width"] = target_idx[: len(source_idx)], np.bincount(
        source_idx, minlength=len(ids)
    )
    links = take_rows(links, np.argsort(source_idx * len(target_ids) + links["target"]))
    links = {
        name: column.astype(np.min_scalar_type(column.max(initial=0)))
        for name, column in links.items()
    }
    offsets = np.array([0, *np.searchsorted(target_ids, bounds), len(target_ids)])
    remote_targets = (
        (block, dst_ids)
        for block, dst_ids in enumerate(np.split(target_ids, offsets[1:-1]))
        if block != block_id
    )
    routing_messages = [
        (block, "linked", {"id": dst_ids})
        for block, dst_ids in remote_targets
        if len(dst_ids)
    ]
    return pack_messages(
        block_id,
        [
            (block_id, "pages", pages),
            (block_id, "links", links),
            (block_id, "cuts", {"at": offsets}),
            *routing_messages,
        ],
    )


class Block:
    """A graph block and its ``inbox`` of messages from the previous step (None in the first step).

    A block's *targets* are its own pages and every page they link to, sorted by id. Sender and receiver both know this
    order, so messages carry values without ids. Block state and incoming messages share the ``rows`` table and are
    distinguished by message name.
    """

    def __init__(self, rows: pa.Table, is_first_step: bool):
        self.number = rows["block"][0].as_py()
        self._held = rows
        self.inbox = None if is_first_step else rows
        self.pages = concat_messages(rows, "pages")
        offsets = concat_messages(rows, "cuts")["at"]
        self._targets_in = list(map(slice, offsets, offsets[1:]))
        self.own = self._targets_in[self.number]
        self.target_count = offsets[-1]

    @cached_property
    def links(self) -> Columns:
        """Link columns: ``source`` (index into the pages), ``target`` (index into the targets) and any attributes."""
        out_degrees = self.pages["width"]
        return concat_messages(self._held, "links") | {
            "source": np.repeat(np.arange(len(out_degrees)), out_degrees)
        }

    @cached_property
    def _linked_from(self) -> dict[int, np.ndarray | slice]:
        ids = self.pages["id"]
        messages = unpack_messages(self._held, "linked")
        return {
            sender: np.searchsorted(ids, payload["id"]) for sender, payload in messages
        } | {self.number: slice(None)}

    def to_targets(self, name: str, values: Columns) -> list[BlockMessage]:
        """Build messages that send each target's value to the block that owns that page."""
        target_slices = (
            (block, rows)
            for block, rows in enumerate(self._targets_in)
            if rows.start < rows.stop
        )
        return [(block, name, take_rows(values, rows)) for block, rows in target_slices]

    def from_sources(self, name: str, reduce_func: np.ufunc, start: Columns) -> Columns:
        """Reduce incoming ``to_targets`` messages to one value per page, using ``start`` as the initial values."""
        acc = {column: values.copy() for column, values in start.items()}
        for sender, payload in unpack_messages(self.inbox, name):
            indices = self._linked_from[sender]
            for column, values in payload.items():
                acc[column][indices] = reduce_func(acc[column][indices], values)
        return acc

    def to_sources(self, name: str, values: Columns) -> list[BlockMessage]:
        """Build messages that send each page's value to the blocks targeting it; ``received`` gives one per target."""
        return [
            (block, name, take_rows(values, indices))
            for block, indices in self._linked_from.items()
        ]

    def to_all(self, name: str, scalars: dict[str, float]) -> list[BlockMessage]:
        """Build messages that broadcast scalar values to every block."""
        row = {column: np.array([value]) for column, value in scalars.items()}
        return [(block, name, row) for block in range(len(self._targets_in))]

    def received(self, name: str) -> Columns:
        """Concatenate the inbox messages with the given name, in sender order."""
        return concat_messages(self.inbox, name)

    def described(self, values: pa.Table) -> pa.Table:
        """Join the block's ``descriptions`` rows to ``values``, an ``(id, ...)`` table that must be in page order."""
        rows = messages_to_table(self._held, "descriptions")
        page_values = values.drop_columns("id").take(
            np.searchsorted(self.pages["id"], rows["id"].to_numpy())
        )
        return pa.table(
            rows.columns + page_values.columns,
            rows.column_names + page_values.column_names,
        )
