"""A ball tree over integer points, built middle-out with the anchors hierarchy (Moore, 2000).

The points are partitioned among about sqrt(n) anchors. The resulting nodes are merged bottom-up, smallest enclosing
ball first, and each is split recursively in the same way. Every node caches the sum and count of its points.

To find each point's nearest codebook entry, a node inherits its parent's candidates and prunes those that cannot be
nearest anywhere in its ball. Once a single candidate remains, the whole node is assigned without scanning its points.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 32

# Relative tolerance for pruning candidates, so that rounding errors never break a tie.
MARGIN = 1e-9


class _BallNode(NamedTuple):
    """A node used during construction: either a leaf with point indices or an internal node with two children."""

    members: np.ndarray | None
    halves: tuple = ()


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = np.subtract(points, centre, dtype=np.float64)
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def assign_anchors(points: np.ndarray, num_anchors: int) -> np.ndarray:
    """Assign each point to the nearest of ``num_anchors`` anchors. The points must be distinct.

    Each new anchor is the point farthest from its current anchor. By the triangle inequality, a point within half the
    distance from its anchor to the new one cannot be reassigned, so its distance is not computed.
    """
    pivots = [int(_distances(points, points[0]).argmax())]
    labels = np.zeros(len(points), np.int64)
    min_dists = _distances(points, points[pivots[0]])
    while len(pivots) < num_anchors:
        pivot = int(min_dists.argmax())
        candidates = np.flatnonzero(
            2 * min_dists > _distances(points[pivots], points[pivot])[labels]
        )
        new_dists = _distances(points[candidates], points[pivot])
        is_closer = new_dists < min_dists[candidates]
        labels[candidates[is_closer]], min_dists[candidates[is_closer]] = (
            len(pivots),
            new_dists[is_closer],
        )
        pivots.append(pivot)
    return labels


def _agglomerate(nodes: list[_BallNode], clusters: list[np.ndarray]) -> _BallNode:
    """Merge nodes pairwise into one tree, smallest enclosing ball first. ``clusters`` holds each node's points."""
    centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    radii = np.array(
        [
            _distances(cluster, centre).max()
            for cluster, centre in zip(clusters, centres)
        ]
    )
    merged_radii = np.empty((len(nodes), len(nodes)))

    def update_merged_radii(node: int) -> None:
        enclosing_radii = (_distances(centres, centres[node]) + radii + radii[node]) / 2
        merged_radii[node] = merged_radii[:, node] = np.maximum(
            enclosing_radii, np.maximum(radii, radii[node])
        )
        merged_radii[node, node] = np.inf

    for node in range(len(nodes)):
        update_merged_radii(node)
    for _ in nodes[1:]:
        target, source = divmod(int(merged_radii.argmin()), len(nodes))
        direction = centres[source] - centres[target]
        centres[target] += (
            direction
            * (merged_radii[target, source] - radii[target])
            / (np.linalg.norm(direction) or 1)
        )
        nodes[target], radii[target] = (
            _BallNode(None, (nodes[target], nodes[source])),
            merged_radii[target, source],
        )
        radii[source] = merged_radii[source] = merged_radii[:, source] = np.inf
        update_merged_radii(target)
    return nodes[target]


def _build_subtree(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> _BallNode:
    if len(indices) <= leaf_size:
        return _BallNode(indices)
    num_anchors = max(
        2, min(math.isqrt(len(indices)), math.ceil(len(indices) / leaf_size))
    )
    labels = assign_anchors(points[indices], num_anchors)
    clusters = [indices[labels == anchor] for anchor in range(num_anchors)]
    return _agglomerate(
        [_build_subtree(points, idx, leaf_size) for idx in clusters],
        [points[idx] for idx in clusters],
    )


class Codebook:
    """Integer entries and their pairwise distances. Only the first of any duplicate entries is a candidate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = np.einsum("ij,ij->i", entries, entries)
        self.candidates = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self.apart = np.array([_distances(entries, entry) for entry in entries])

    def comparable(self, points: np.ndarray) -> np.ndarray:
        """Cast points to float64 for faster multiplication in ``nearest``, provided all its sums stay exact."""
        max_abs = int(max(np.abs(points).max(), np.abs(self.entries).max()))
        return (
            points.astype(np.float64)
            if 3 * points.shape[1] * max_abs**2 < 2**53
            else points
        )

    def nearest(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each point's nearest candidate using exact arithmetic. Candidates are sorted; ties go to the first."""
        return candidates[
            (self.squares[candidates] - 2 * points @ self.entries[candidates].T).argmin(
                axis=1
            )
        ]

    def contenders(
        self, candidates: np.ndarray, centre: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return the candidates that could be nearest to some point in the ball.

        A candidate is pruned if the ball lies entirely beyond the hyperplane halfway between it and the candidate
        nearest the centre.
        """
        squared_dists = _distances(self.entries[candidates], centre) ** 2
        best = squared_dists.argmin()
        slack = (
            2
            * (radius + MARGIN * (radius + np.abs(centre).max()))
            * self.apart[candidates[best], candidates]
        )
        return candidates[squared_dists * (1 - MARGIN) <= squared_dists[best] + slack]


class BallTree(NamedTuple):
    """An array-backed ball tree in which node b holds the distinct ``points[first[b]:end[b]]``.

    Node 0 is the root. The children of node b are b + 1 and ``second[b]``, which is 0 for a leaf. ``point_of`` maps
    each input row to its point, and ``copies`` counts the input rows per point.
    """

    points: np.ndarray
    copies: np.ndarray
    point_of: np.ndarray
    first: np.ndarray
    end: np.ndarray
    second: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, leaf_size: int = LEAF_SIZE) -> Self:
        """Build a tree from one or more integer rows, deduplicating equal rows into a single point."""
        points, inverse, weights = np.unique(
            rows, axis=0, return_inverse=True, return_counts=True
        )
        order, starts, right_child = [], [], []
        stack = [
            (
                _build_subtree(
                    points.astype(np.float64), np.arange(len(points)), leaf_size
                ),
                None,
            )
        ]
        while stack:
            node, parent = stack.pop()
            if parent is not None:
                right_child[parent] = len(starts)
            if node.halves:
                stack += [(node.halves[1], len(starts)), (node.halves[0], None)]
            starts.append(len(order))
            right_child.append(0)
            order += [] if node.halves else node.members.tolist()
        ends = [*starts[1:], len(order)]
        for node in reversed(np.flatnonzero(right_child)):
            ends[node] = ends[right_child[node]]

        points, weights = points[order], weights[order]
        prefix_sums = np.pad(
            np.column_stack([points * weights[:, None], weights]).cumsum(axis=0),
            [(1, 0), (0, 0)],
        )
        totals = prefix_sums[ends] - prefix_sums[starts]
        sums, counts = totals[:, :-1], totals[:, -1]
        radii = [
            _distances(points[a:b], centre).max()
            for a, b, centre in zip(starts, ends, sums / counts[:, None])
        ]
        node_arrays = map(np.array, (starts, ends, right_child, sums, counts, radii))
        return cls(points, weights, np.argsort(order)[inverse], *node_arrays)

    def to_bytes(self) -> bytes:
        """Serialize the tree in NumPy's file format, downcasting integers to the smallest dtype that fits."""
        stream = io.BytesIO()
        for values in self:
            is_integer = values.dtype.kind == "i"
            np.save(
                stream,
                (
                    values.astype(np.min_scalar_type(-np.abs(values).max() - 1))
                    if is_integer
                    else values
                ),
            )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a tree written by ``to_bytes``."""
        stream = io.BytesIO(data)
        arrays = (np.load(stream) for _ in cls._fields)
        return cls(
            *(
                values.astype(np.int64) if values.dtype.kind == "i" else values
                for values in arrays
            )
        )

    def claims(self, codebook: Codebook) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node, candidates)`` pairs that cover all points. Only leaves can have multiple candidates."""
        centres = self.sums / self.counts[:, None]
        stack = [(0, codebook.candidates)]
        while stack:
            node, parent_candidates = stack.pop()
            candidates = codebook.contenders(
                parent_candidates, centres[node], self.radii[node]
            )
            if len(candidates) > 1 and self.second[node]:
                stack += [(self.second[node], candidates), (node + 1, candidates)]
            else:
                yield node, candidates

    def totals(self, codebook: Codebook) -> np.ndarray:
        """Return the sum of the rows nearest to each entry, with the row count in the last column."""
        node_totals = np.column_stack([self.sums, self.counts])
        point_totals = np.column_stack(
            [self.points * self.copies[:, None], self.copies]
        )
        points = codebook.comparable(self.points)
        labels = []
        partial_totals = []
        for node, candidates in self.claims(codebook):
            node_slice = slice(self.first[node], self.end[node])
            is_resolved = len(candidates) == 1
            labels.append(
                candidates
                if is_resolved
                else codebook.nearest(points[node_slice], candidates)
            )
            partial_totals.append(
                node_totals[[node]] if is_resolved else point_totals[node_slice]
            )
        totals = np.zeros((len(codebook.entries), node_totals.shape[1]), np.int64)
        np.add.at(totals, np.concatenate(labels), np.concatenate(partial_totals))
        return totals

    def assign(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest entry and the squared distance to it for each input row."""
        points = codebook.comparable(self.points)
        labels = np.empty(len(self.points), np.int64)
        for node, candidates in self.claims(codebook):
            node_slice = slice(self.first[node], self.end[node])
            labels[node_slice] = (
                candidates
                if len(candidates) == 1
                else codebook.nearest(points[node_slice], candidates)
            )
        residuals = self.points - codebook.entries[labels]
        return (
            labels[self.point_of],
            np.einsum("ij,ij->i", residuals, residuals)[self.point_of],
        )
