"""Branch-and-bound top-k search over an FP-tree of document term vectors (Han, Pei and Yin, 2000).

Term ids are assigned by descending frequency, and each document is stored as the path of its sorted terms, so documents
share prefixes. The tree is path-compressed. Each node tracks the maximum count of every term and the minimum length
norm in its subtree. Scores increase with term count and decrease with the norm, so scoring a node as if it were a
document gives an upper bound for its subtree, and the score of a leaf is exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tastegraph.llm.arrays import (
    as_blobs,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_bounds,
    sorted_distinct,
)

# Integer BM25 with k1 = 1.2: each term adds its weight times ``SCORE_SCALE * 1000 tf / (1000 tf + SATURATION * norm)``.
SCORE_SCALE = 1_000_000
SATURATION = 12

# Batch sizes: the number of node visits popped from the stack, and the number of terms scored, per step.
VISITS_PER_STEP = 1024
TERMS_PER_STEP = 2**17

NO_DOC_ID = np.iinfo(np.int64).min


class QueryItems(NamedTuple):
    """A batch of queries in CSR layout. Query i has the weighted ``terms`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopKResults:
    """The current top ``k`` documents per query, with the score and id thresholds that a candidate must beat."""

    def __init__(self, k: int, score_to_beat: np.ndarray, id_to_beat: np.ndarray):
        self.k = k
        self.score_to_beat = score_to_beat.copy()
        self.id_to_beat = id_to_beat.copy()
        self.item, self.doc_id, self.score = np.empty((3, 0), np.int64)

    def may_admit(
        self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that would enter their query's top k. The lower id wins a tie."""
        threshold = self.score_to_beat[item]
        return (score > threshold) | (
            (score == threshold) & (doc_id < self.id_to_beat[item])
        )

    def admit(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        """Merge in candidates, truncate each query's results to the top k, and update the thresholds."""
        rows = np.hstack([[self.item, self.doc_id, self.score], [item, doc_id, score]])
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - rows[0].searchsorted(rows[0])
        self.item, self.doc_id, self.score = rows[:, rank < self.k]
        full_items, self.id_to_beat[full_items], self.score_to_beat[full_items] = rows[
            :, rank == self.k - 1
        ]


def _common_prefix_lengths(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of adjacent paths."""
    offsets = lengths_to_offsets(lengths)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    mismatches = np.flatnonzero(
        terms[concat_ranges(offsets[:-2], min_lengths)]
        != terms[concat_ranges(offsets[1:-1], min_lengths)]
    )
    pair_offsets = lengths_to_offsets(min_lengths)
    first_mismatch = np.append(mismatches, pair_offsets[-1])[
        mismatches.searchsorted(pair_offsets[:-1])
    ]
    return np.minimum(first_mismatch - pair_offsets[:-1], min_lengths)


def _branches(prefix_lengths: list[int]) -> list[tuple[int, int]]:
    """Return the ``(child, parent)`` trie edges for sorted paths, bottom up. Leaves are numbered first, then the root."""
    num_leaves = len(prefix_lengths) + 1
    depth = {num_leaves: 0}
    stack = [num_leaves]
    edges = []
    for child, prefix_length in enumerate([*prefix_lengths, 0]):
        while depth[stack[-1]] > prefix_length:
            edges.append((child, child := stack.pop()))
        if depth[stack[-1]] < prefix_length:
            stack.append(num_leaves + len(depth))
            depth[stack[-1]] = prefix_length
        edges.append((child, stack[-1]))
    return edges


class FpTree:
    """A compressed trie of documents. Document i has ``lengths[i]`` ascending ``terms`` with matching ``counts``."""

    def __init__(
        self,
        ids: np.ndarray,
        norms: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ):
        offsets = lengths_to_offsets(lengths)
        order = pc.sort_indices(as_blobs(terms.astype(">u4"), offsets)).to_numpy()
        postings = concat_ranges(offsets[order], lengths[order])
        lengths = lengths[order]
        self._terms = terms[postings]
        self._counts = counts[postings]
        self._leaf = np.repeat(np.arange(len(ids)), lengths)
        self._branches = _branches(
            _common_prefix_lengths(self._terms, lengths).tolist()
        )
        self.root = len(ids)
        self.size = len(self._branches) + 1

        child, parent = np.array(self._branches).T
        self._children = child[np.argsort(parent, kind="stable")]
        self._first_child = lengths_to_offsets(np.bincount(parent, minlength=self.size))
        self.lowest_id, self.lowest_norm = self._lowest(ids[order]), self._lowest(
            norms[order]
        )

    def _lowest(self, leaf_values: np.ndarray) -> np.ndarray:
        subtree_min = leaf_values.tolist() + [int(leaf_values.max())] * (
            self.size - len(leaf_values)
        )
        for child, parent in self._branches:
            subtree_min[parent] = min(subtree_min[parent], subtree_min[child])
        return np.array(subtree_min, np.int64)

    def highest_counts(self, query_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum count of each query term per subtree, dictionary-encoded as ``(codes, counts)``."""
        term_columns = np.full(max(self._terms.max(), query_terms.max()) + 1, -1)
        term_columns[query_terms] = np.arange(len(query_terms))
        matches = np.flatnonzero(term_columns[self._terms] >= 0)
        counts = sorted_distinct(np.append(self._counts[matches], 0)).astype(np.int64)
        max_codes = np.zeros(
            (self.size, len(query_terms)), np.min_scalar_type(len(counts))
        )
        max_codes[self._leaf[matches], term_columns[self._terms[matches]]] = (
            counts.searchsorted(self._counts[matches])
        )
        for child, parent in self._branches:
            np.maximum(max_codes[parent], max_codes[child], out=max_codes[parent])
        return max_codes, counts

    def search(self, items: QueryItems, top_k: TopKResults) -> int:
        """Update ``top_k`` with every qualifying document and return the number of nodes scored.

        All queries share one stack. Each is searched depth first, highest upper bound first, pruning any subtree whose
        bound cannot enter its top k.
        """
        query_terms, term_columns = np.unique(items.terms, return_inverse=True)
        max_codes, counts = self.highest_counts(query_terms)
        sizes = np.diff(items.starts)

        def compute_bounds(item: np.ndarray, node: np.ndarray) -> np.ndarray:
            term_idx = concat_ranges(items.starts[item], sizes[item])
            node_idx = np.repeat(node, sizes[item])
            scaled_tf = (
                1000
                * counts[
                    max_codes.take(node_idx * len(query_terms) + term_columns[term_idx])
                ]
            )
            term_scores = items.weights[term_idx] * (
                SCORE_SCALE
                * scaled_tf
                // (scaled_tf + SATURATION * self.lowest_norm[node_idx])
            )
            return np.add.reduceat(term_scores, lengths_to_offsets(sizes[item])[:-1])

        def visit(item: np.ndarray, node: np.ndarray) -> np.ndarray:
            """Add qualifying leaves to ``top_k``; return ``(item, node, bound)`` for unpruned inner nodes, best last."""
            bounds = np.concatenate(
                [
                    compute_bounds(item[chunk], node[chunk])
                    for chunk in chunk_by_size(sizes[item], TERMS_PER_STEP)
                ]
            )
            is_candidate = top_k.may_admit(item, self.lowest_id[node], bounds)
            if (is_hit := is_candidate & (node < self.root)).any():
                top_k.admit(item[is_hit], self.lowest_id[node[is_hit]], bounds[is_hit])
            frontier = np.stack([item, node, bounds])[:, is_candidate & ~is_hit]
            frontier = frontier[:, np.lexsort((-frontier[2], frontier[0]))]
            rank = np.arange(frontier.shape[1]) - frontier[0].searchsorted(frontier[0])
            return frontier[:, np.argsort(-rank, kind="stable")]

        stack = visit(np.arange(len(sizes)), np.full(len(sizes), self.root))
        num_scored = len(sizes)
        while stack.shape[1]:
            stack, (item, node, bounds) = (
                stack[:, :-VISITS_PER_STEP],
                stack[:, -VISITS_PER_STEP:],
            )
            fan_out = np.diff(self._first_child)[node] * top_k.may_admit(
                item, self.lowest_id[node], bounds
            )
            for chunk in chunk_by_size(fan_out, TERMS_PER_STEP):
                if len(
                    children := self._children[
                        concat_ranges(self._first_child[node[chunk]], fan_out[chunk])
                    ]
                ):
                    stack = np.hstack(
                        [stack, visit(np.repeat(item[chunk], fan_out[chunk]), children)]
                    )
            num_scored += int(fan_out.sum())
        return num_scored


def build_term_vectors(
    row_indices: np.ndarray, terms: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate term occurrences into CSR vectors: row offsets, each row's sorted distinct terms, and their counts."""
    keys = np.sort(row_indices.astype(np.int64) << 32 | terms)
    bounds = run_bounds(keys)
    row_ids, term_ids = np.divmod(keys[bounds[:-1]], 2**32)
    return (
        lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)),
        term_ids,
        np.diff(bounds),
    )
