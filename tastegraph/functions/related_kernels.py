"""Count the sources shared by page pairs within each task, emitting only each page's top-k candidates.

Pages are hash-partitioned into blocks, and a block receives the links of every source that links to one of its pages.
A high-degree page (more than ``max_sources`` sources) would skew its task, so it is not assigned to a block. Its pairs
are counted in the other page's block instead.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastegraph.functions.kernels import spans
from tastegraph.functions.parcels import (
    Columns,
    concat_messages,
    pack_messages,
    take_rows,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages that are adjacent by name tend to share sources, so they are co-located in chunks of this size.
PAGES_PER_CHUNK = 256

# Approximate number of pair occurrences counted per batch.
BATCH_TERMS = 2**19

COUNT_COLUMNS = (
    "movie_a",
    "movie_b",
    "ordinary",
    "sources_a",
    "sources_b",
    "hubs_a",
    "hubs_b",
)
CANDIDATES_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), "position int"]
)


def _assign_link_blocks(
    links: Columns, num_blocks: int, max_sources: float
) -> np.ndarray:
    """Return the block id of each link's page, or -1 if the page has more than ``max_sources`` sources."""
    hashes = (links["movie_id"] // PAGES_PER_CHUNK).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> np.uint64(32)
    return np.where(
        links["sources"] > max_sources, -1, hashes.astype(np.int64) * num_blocks >> 32
    )


def route_links_to_blocks(
    rows: pa.Table, num_blocks: int, max_sources: float
) -> pa.Table:
    """Pack all of a source's ``(src, movie_id, sources, hubs)`` links into messages for each block it links to."""
    rows = rows.sort_by([("src", "ascending"), ("movie_id", "ascending")])
    links = {name: rows[name].to_numpy() for name in ("movie_id", "sources", "hubs")}
    _, offsets, degrees = np.unique(
        rows["src"].to_numpy(), return_index=True, return_counts=True
    )
    links["is_first"] = np.bincount(offsets, minlength=len(rows)).astype(np.int8)
    routing_keys = np.sort(
        _assign_link_blocks(links, num_blocks, max_sources) * len(offsets)
        + np.repeat(np.arange(len(offsets)), degrees)
    )
    block, source = np.divmod(
        routing_keys[np.diff(routing_keys, prepend=routing_keys[0] - 1) > 0],
        len(offsets),
    )
    sources_by_block = enumerate(
        np.split(source, np.searchsorted(block, np.arange(num_blocks)))[1:]
    )
    return pack_messages(
        0,
        (
            (
                dst_block,
                "lists",
                take_rows(links, spans(offsets[sources], degrees[sources])),
            )
            for dst_block, sources in sources_by_block
            if len(sources)
        ),
    )


def _select_top_k_candidates(
    a: np.ndarray,
    b: np.ndarray,
    shared_counts: np.ndarray,
    pages: Columns,
    k: int,
    digits: int,
) -> pa.Table:
    """Select each page's top ``k`` pairs, plus any that could reach the top ``k`` once shared hubs are counted."""
    norm = np.sqrt(pages["sources"][a].astype(float) * pages["sources"][b])
    min_score = np.rint(shared_counts / norm * 10.0**digits)
    max_score = np.rint(
        (shared_counts + np.minimum(pages["hubs"][a], pages["hubs"][b]))
        / norm
        * 10.0**digits
    )
    # Each page's pairs are already in ascending order of b, so a stable sort breaks ties by b.
    order = np.argsort(a * (10**digits + 1) - min_score.astype(np.int64), kind="stable")
    a, b, shared_counts, min_score, max_score = (
        values[order] for values in (a, b, shared_counts, min_score, max_score)
    )
    group_start = np.searchsorted(a, a)
    position = np.arange(1, len(a) + 1) - group_start
    cutoff = np.minimum(group_start + k, len(a)) - 1
    is_candidate = (
        (position <= k)
        | (max_score > min_score[cutoff])
        | ((max_score == min_score[cutoff]) & (b < b[cutoff]))
    )
    candidates = {
        "ordinary": shared_counts[is_candidate],
        "position": position[is_candidate].astype(np.int32),
    }
    for side, indices in (("a", a[is_candidate]), ("b", b[is_candidate])):
        candidates |= {
            f"{name.removesuffix('_id')}_{side}": values[indices]
            for name, values in pages.items()
        }
    return pa.table(candidates).select([*COUNT_COLUMNS, "position"])


def contenders(
    messages: pa.Table, num_blocks: int, max_sources: float, k: int, digits: int
) -> pa.Table:
    """Return candidates (``CANDIDATES_SCHEMA``) for the block's pages, plus its candidates for high-degree pages."""
    links = concat_messages(messages, "lists")
    offsets = np.flatnonzero(is_first := links.pop("is_first"))
    degrees = np.diff(offsets, append=len(is_first))
    source = np.cumsum(is_first) - 1
    _, first_indices, page = np.unique(
        links["movie_id"], return_index=True, return_inverse=True
    )
    pages = take_rows(links, first_indices)
    local_links = np.flatnonzero(
        _assign_link_blocks(links, num_blocks, max_sources)
        == messages["block"][0].as_py()
    )
    local_links = local_links[np.argsort(page[local_links])]
    term_counts = degrees[source[local_links]]
    batch_ids = (np.cumsum(term_counts) - term_counts)[
        np.searchsorted(page[local_links], page[local_links])
    ] // BATCH_TERMS
    tables = []
    for batch in np.split(local_links, np.flatnonzero(np.diff(batch_ids)) + 1):
        a = np.repeat(page[batch], degrees[source[batch]])
        b = page[spans(offsets[source[batch]], degrees[source[batch]])]
        pair_keys, shared_counts = np.unique(
            (a * len(first_indices) + b)[a != b], return_counts=True
        )
        a, b = np.divmod(pair_keys, len(first_indices))
        is_high_degree = pages["sources"][b] > max_sources
        tables.append(_select_top_k_candidates(a, b, shared_counts, pages, k, digits))
        tables.append(
            _select_top_k_candidates(
                b[is_high_degree],
                a[is_high_degree],
                shared_counts[is_high_degree],
                pages,
                k,
                digits,
            )
        )
    return pa.concat_tables(tables).combine_chunks()
