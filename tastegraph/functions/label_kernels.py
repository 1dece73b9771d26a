"""Minimum-label propagation within a block of a link graph and across blocks."""

import sys
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastegraph.functions.block_kernels import Block
from tastegraph.functions.parcels import BlockMessage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of hops a label propagates within its block per step.
MAX_LOCAL_HOPS = 64

NO_LABEL = 2**63 - 1


class PropagationDirection(NamedTuple):
    """Whether labels propagate forward (``along`` links), backward (``against`` them), or both."""

    along: bool
    against: bool


def _get_intra_block_links(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the local source and target indices of links with both endpoints in the block."""
    target = block.links["target"].astype(np.int64)
    is_local = (target >= block.own.start) & (target < block.own.stop)
    return block.links["source"][is_local], target[is_local] - block.own.start


def given_labels(block: Block) -> np.ndarray:
    """Return the ``label`` column of the block's pages."""
    return block.pages["label"]


def short_cycle_labels(block: Block) -> np.ndarray:
    """Return 0 for pages with a self-loop or a reciprocal link within the block, and 1 for all others."""
    (source, target), num_pages = _get_intra_block_links(block), len(block.pages["id"])
    labels = np.ones(num_pages, np.int64)
    labels[
        np.intersect1d(
            source * num_pages + target, target * num_pages + source, assume_unique=True
        )
        // num_pages
    ] = 0
    return labels


def _propagate_labels_locally(
    labels: np.ndarray, directions: list[tuple[np.ndarray, np.ndarray]]
) -> None:
    is_updated = np.ones(len(labels), dtype=bool)
    for _ in range(MAX_LOCAL_HOPS):
        previous_labels = labels.copy()
        for source, target in directions:
            active = np.flatnonzero(is_updated[source])
            np.minimum.at(labels, target[active], labels[source[active]])
        if not (is_updated := labels < previous_labels).any():
            break


def step(
    block: Block,
    ways: Mapping[str, PropagationDirection],
    start: Callable[[Block], np.ndarray],
) -> list[BlockMessage]:
    """Merge incoming labels, propagate them and send them on in each direction. ``changes`` counts updated labels."""
    source = block.links["source"]
    target = block.links["target"]
    local_links = _get_intra_block_links(block)
    is_first_step = block.inbox is None
    messages = []
    min_labels = {}
    num_changes = 0
    previous_labels = (
        dict.fromkeys(ways, start(block)) if is_first_step else block.received("labels")
    )
    for name, direction in ways.items():
        labels = previous_labels[name].copy()
        if direction.along and not is_first_step:
            labels = block.from_sources(f"{name} along", np.minimum, {name: labels})[
                name
            ]
        if direction.against and not is_first_step:
            np.minimum.at(
                labels, source, block.received(f"{name} against")[name][target]
            )
        _propagate_labels_locally(
            labels,
            [
                edges
                for edges, is_enabled in zip(
                    (local_links, local_links[::-1]), direction
                )
                if is_enabled
            ],
        )
        is_updated = (labels < previous_labels[name]) | is_first_step
        if direction.along:
            outgoing_labels = np.full(block.target_count, NO_LABEL)
            active = np.flatnonzero(is_updated[source])
            np.minimum.at(outgoing_labels, target[active], labels[source[active]])
            messages += block.to_targets(f"{name} along", {name: outgoing_labels})
        if direction.against:
            messages += block.to_sources(f"{name} against", {name: labels})
        min_labels[name], num_changes = labels, num_changes + is_updated.sum()
    return [
        *messages,
        (block.number, "labels", min_labels),
        (block.number, "changes", {"count": np.array([num_changes])}),
    ]


def labels_so_far(block: Block) -> pa.Table:
    """Return ``(id, <direction>...)`` with the labels from the latest step."""
    return pa.table({"id": block.pages["id"], **block.received("labels")})
