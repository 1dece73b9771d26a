"""PageRank within one block of a link graph.

Pages have an ``out_degree`` and, for each rank variant (lane), ``<variant>_start``, plus ``<variant>_restart`` if the
variant teleports. A variant whose initial and restart distributions are the same has only the restart column.
"""

import sys
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastegraph.functions.block_kernels import Block
from tastegraph.functions.parcels import Columns, BlockMessage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS_SCHEMA = "lane string, total_rank double, dead_end_rank double, max_rank double, rank_change double"


class RankVariant(NamedTuple):
    """Fractions of its rank that a page sends and retains. With ``teleports``, unsent rank goes to the restart pages."""

    sent: float
    kept: float
    teleports: bool


# Undamped random walk that restarts only at dead ends.
RANDOM_WALK = "wandering"
RANDOM_WALK_VARIANTS = {RANDOM_WALK: RankVariant(1.0, 0.0, True)}


def _gather_ranks(block: Block, lanes: Mapping[str, RankVariant]) -> Columns:
    if block.inbox is None:
        return {
            name: block.pages.get(f"{name}_start", block.pages.get(f"{name}_restart"))
            for name in lanes
        }
    teleport_mass = block.received("pooled")
    zeros = np.zeros(len(block.pages["id"]))
    restart_ranks = {
        name: teleport_mass[name].sum() * block.pages.get(f"{name}_restart", zeros)
        for name in lanes
    }
    return block.from_sources("flows", np.add, restart_ranks)


def _scatter_ranks(
    block: Block, lanes: Mapping[str, RankVariant], ranks: Columns
) -> list[BlockMessage]:
    links = block.links
    out_degrees = block.pages["out_degree"]
    contributions = {}
    teleport_mass = {}
    for name, variant in lanes.items():
        sent = variant.sent * ranks[name]
        retained = variant.kept * ranks[name]
        link_contributions = (sent / np.maximum(out_degrees, 1))[
            links["source"]
        ] * links.get("link_count", 1)
        contributions[name] = np.bincount(
            links["target"], link_contributions, block.target_count
        ).astype(float, copy=False)
        teleport_mass[name] = (
            retained.sum() + sent[out_degrees == 0].sum() if variant.teleports else 0.0
        )
        if not variant.teleports:
            contributions[name][block.own] += retained
    return block.to_targets("flows", contributions) + block.to_all(
        "pooled", teleport_mass
    )


def step(
    block: Block, lanes: Mapping[str, RankVariant], remember: bool
) -> list[BlockMessage]:
    """Scatter the block's ranks along its links. With ``remember``, the block also sends them to itself for the next step."""
    ranks = _gather_ranks(block, lanes)
    messages = _scatter_ranks(block, lanes, ranks)
    return [*messages, (block.number, "before", ranks)] if remember else messages


def measures(block: Block, lanes: Mapping[str, RankVariant]) -> pa.Table:
    """Compute the block's metrics (``METRICS_SCHEMA``) after a step with ``remember=True``."""
    previous_ranks = block.received("before")
    is_dead_end = block.pages["out_degree"] == 0
    rows = [
        {
            "lane": name,
            "total_rank": ranks.sum(),
            "dead_end_rank": ranks[is_dead_end].sum(),
            "max_rank": ranks.max(),
            "rank_change": np.abs(ranks - previous_ranks[name]).sum(),
        }
        for name, ranks in _gather_ranks(block, lanes).items()
    ]
    return pa.Table.from_pylist(rows)


def vector(block: Block, lanes: Mapping[str, RankVariant]) -> pa.Table:
    """Return the ranks of the block's pages as ``(id, <variant>...)``."""
    return pa.table({"id": block.pages["id"], **_gather_ranks(block, lanes)})


def both_vectors(block: Block, lanes: Mapping[str, RankVariant]) -> pa.Table:
    """Return ``(id, <variant>..., <variant>_ahead...)``: the ranks before and after a step with ``remember=True``."""
    next_ranks = {
        f"{name}_ahead": ranks for name, ranks in _gather_ranks(block, lanes).items()
    }
    return pa.table({"id": block.pages["id"], **block.received("before"), **next_ranks})


def _accumulate_power_series(
    block: Block, walk_ranks: Columns, shares: Mapping[str, float]
) -> Columns:
    partial_sums = {} if block.inbox is None else block.received("series")
    return {
        name: partial_sums.get(name, 0.0) + weight * walk_ranks[RANDOM_WALK]
        for name, weight in shares.items()
    }


def series_step(block: Block, shares: Mapping[str, float]) -> list[BlockMessage]:
    """Scatter the ``RANDOM_WALK`` ranks along the links and add them, weighted by ``shares``, to each partial sum."""
    ranks = _gather_ranks(block, RANDOM_WALK_VARIANTS)
    return [
        *_scatter_ranks(block, RANDOM_WALK_VARIANTS, ranks),
        (block.number, "series", _accumulate_power_series(block, ranks, shares)),
    ]


def series_vector(block: Block, shares: Mapping[str, float]) -> pa.Table:
    """Return ``(id, <sum>...)`` for the block's pages, adding the final weighted ``RANDOM_WALK`` term to each sum."""
    return pa.table(
        {
            "id": block.pages["id"],
            **_accumulate_power_series(
                block, _gather_ranks(block, RANDOM_WALK_VARIANTS), shares
            ),
        }
    )
