"""HITS (hubs and authorities) kernels for one link graph block. Authorities are normalized to sum to 1 each step."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastegraph.functions.block_kernels import Block
from tastegraph.functions.parcels import BlockMessage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hubs(block: Block) -> np.ndarray:
    if block.inbox is None:
        return np.ones(len(block.pages["id"]))
    target_authorities = block.received("authorities")["value"][block.links["target"]]
    return np.bincount(
        block.links["source"], target_authorities, len(block.pages["id"])
    ).astype(float, copy=False)


def send_hubs(block: Block) -> list[BlockMessage]:
    """Sum incoming authority scores into hub scores and propagate them along out-links."""
    contributions = np.bincount(
        block.links["target"], _hubs(block)[block.links["source"]], block.target_count
    )
    return block.to_targets("flows", {"value": contributions}) + block.to_all(
        "total", {"value": contributions.sum()}
    )


def return_authorities(block: Block) -> list[BlockMessage]:
    """Sum incoming hub scores into normalized authority scores and send them to the source blocks."""
    sums = block.from_sources(
        "flows", np.add, {"value": np.zeros(len(block.pages["id"]))}
    )["value"]
    return block.to_sources(
        "authorities", {"value": sums / (block.received("total")["value"].sum() or 1.0)}
    )


def scores(block: Block) -> pa.Table:
    """Return ``(id, hub, authority)`` from the received authority scores. Hub scores are not normalized."""
    authorities = block.received("authorities")["value"][block.own]
    return pa.table(
        {"id": block.pages["id"], "hub": _hubs(block), "authority": authorities}
    )
