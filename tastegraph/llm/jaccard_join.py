"""Exact Jaccard similarity join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When all sets share a global order, rarest shingle first, two similar sets must have a shingle in common in their
prefixes, so only the prefixes are joined. The length and positional filters run in the join, the suffix filter runs
after it, and each pair is verified at most once. The filters use hashes; verification uses the actual shingles.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields a single
shingle; a null or blank text yields none and matches nothing. Rows with a null id are dropped, and duplicate ids keep
the maximum text. Identical texts are deduplicated before the join and represented by their ``original``, the lowest id.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from tastegraph.llm.components import connected_components
from tastegraph.llm.frames import (
    find_duplicate_groups,
    fingerprint,
    join_by_id,
    materialize_in_small_batches,
    deduplicate_by_id,
)
from tastegraph.llm.shingles import build_frequency_ordered_sets, shingle_set
from tastegraph.operators.joins import tiled_join
from tastegraph.sources.scratch import (
    Stored,
    materialize,
    save_table,
    new_scratch_path,
    scratch_scope,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
SUFFIX_PARTS = 16

# Up to this many pairs per posting, joining all remaining pairs is cheaper than another round of anchor matching.
SMALL_PAIR_COUNT = 64

PAIR_KEY = ["doc_a", "doc_b"]


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return (
        int(np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a))
        if len(b)
        else 0
    )


def suffix_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Upper-bound the overlap of two sorted sets: split both at the same pivots and sum each range's smaller size."""
    pivots = b[:: len(b) // SUFFIX_PARTS + 1]
    sizes_a, sizes_b = (
        np.diff(side.searchsorted(pivots), append=len(side)) for side in (a, b)
    )
    return int(np.minimum(sizes_a, sizes_b).sum())


def overlap_if_enough(a: np.ndarray, b: np.ndarray, needed: int) -> int:
    """Return the overlap of two sorted sets, or 0 if it is below ``needed``. Exits early on the suffix bound."""
    if min(len(a), len(b)) < needed:
        return 0
    prefix_end = min(a[-needed], b[-needed])
    split_a = a.searchsorted(prefix_end, "right")
    split_b = b.searchsorted(prefix_end, "right")
    overlap = _intersection_size(a[:split_a], b[:split_b])
    if overlap + suffix_bound(a[split_a:], b[split_b:]) < needed:
        return 0
    overlap += _intersection_size(a[split_a:], b[split_b:])
    return overlap if overlap >= needed else 0


def _verify(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, width: int
) -> Stored:
    """Return ``(doc_a, doc_b, similarity)`` for each candidate pair. Similarities below the threshold are null.

    Hashes are only used to reject pairs. The remaining pairs are verified against the actual shingles of their texts.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = functools.lru_cache(maxsize=2)(
            functools.partial(shingle_set, width=width)
        )
        for batch in batches:
            sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            min_overlap = -(
                -sizes
                * threshold.numerator
                // (threshold.numerator + threshold.denominator)
            )
            hash_sets = (
                (shared.values.to_numpy() for shared in batch[name])
                for name in ("shared_a", "shared_b")
            )
            overlap = np.fromiter(
                map(overlap_if_enough, *hash_sets, min_overlap), np.int64
            )
            texts_a, texts_b = (
                batch[name].cast(pa.binary()) for name in ("text_a", "text_b")
            )
            for row in np.flatnonzero(overlap).tolist():
                overlap[row] = len(
                    get_shingles(texts_a[row].as_py())
                    & get_shingles(texts_b[row].as_py())
                )
            similarity = pa.array(
                overlap / (sizes - overlap), mask=overlap < min_overlap
            )
            yield batch.select(PAIR_KEY).append_column("similarity", similarity)

    for side in "ab":
        names = (f"{name}_{side}" for name in ("doc", "size", "shared", "text"))
        candidates = candidates.join(
            sets.select("doc_id", "size", "shared", "text").toDF(*names), f"doc_{side}"
        )
    scored_pairs = candidates.mapInArrow(
        verify_batches, "doc_a bigint, doc_b bigint, similarity double"
    )
    return materialize_in_small_batches(scored_pairs, links=count("similarity"))


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes to ``(shingle, doc_id, size, commonness, rest)``. ``rest`` counts this and later shingles."""
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )
    prefix = F.slice("shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)))
    prefixes = sets.select(
        "doc_id",
        "size",
        "commonness",
        size("shared").alias("rest"),
        prefix.alias("prefix"),
    )
    postings = prefixes.select(
        "doc_id",
        "size",
        "commonness",
        "rest",
        posexplode("prefix").alias("place", "shingle"),
    )
    return postings.withColumn("rest", col("rest").cast("bigint") - col("place")).drop(
        "place"
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build the length and positional filters against ``other``. A true match passes on its rarest shared shingle."""
    sizes = col("size"), col("other.size")
    has_similar_length = (
        least(*sizes) * threshold.denominator >= greatest(*sizes) * threshold.numerator
    )
    return has_similar_length & _meets_threshold(
        least("rest", "other.rest"), sizes[0] + sizes[1], threshold
    )


def _ordered_pair_columns() -> list[Column]:
    return [
        least("doc_id", "other.doc_id").alias("doc_a"),
        greatest("doc_id", "other.doc_id").alias("doc_b"),
    ]


def _join_prefixes(
    postings: DataFrame, others: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct cross-component pairs that share a prefix shingle and pass the candidate filters."""
    others = others.select(
        "shingle", struct("doc_id", "size", "rest", "component").alias("other")
    )
    joined = tiled_join(
        postings.select("shingle", "doc_id", "size", "rest", "component"),
        others,
        ["shingle"],
    )
    is_cross_component = col("component") != col("other.component")
    return (
        joined.filter(is_cross_component & _passes_candidate_filters(threshold))
        .select(*_ordered_pair_columns())
        .distinct()
    )


def _anchor_pairs(
    postings: DataFrame, checked_pairs: DataFrame | None, threshold: Fraction
) -> DataFrame:
    """Pair each document with its top unchecked anchor, if any. Each shingle's anchor has the highest commonness."""
    anchor_struct = struct("commonness", "doc_id", "size", "rest", "component")
    anchors = materialize(
        postings.groupBy("shingle").agg(F.max(anchor_struct).alias("other"))
    ).frame
    pairs = postings.join(anchors, "shingle").filter(
        col("component") != col("other.component")
    )
    pairs = pairs.filter(_passes_candidate_filters(threshold)).select(
        "doc_id", "other.commonness", *_ordered_pair_columns()
    )
    pairs = (
        pairs
        if checked_pairs is None
        else pairs.join(checked_pairs, PAIR_KEY, "left_anti")
    )
    best_pairs = pairs.groupBy("doc_id").agg(
        F.max(struct("commonness", *PAIR_KEY)).alias("best")
    )
    return best_pairs.select("best.doc_a", "best.doc_b").distinct()


def _get_unresolved_postings(
    postings: DataFrame, components: DataFrame, threshold: Fraction
) -> Stored:
    """Return the postings that could still merge two components, and the number of ``pairs`` their join would produce.

    ``is_outsider`` flags postings outside their shingle's largest component. Every cross-component edge involves one.
    """
    assigned = postings.join(
        components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    component = coalesce("component_id", "doc_id").alias("component")
    assigned = assigned.select(
        "shingle", "doc_id", "size", "commonness", "rest", component
    )
    component_stats = assigned.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        F.min("smallest").alias("smallest"),
        max_by("component", "members").alias("largest"),
    )
    cross_component_shingles = materialize(
        shingle_stats.filter(col("components") > 1)
    ).frame
    can_match = _meets_threshold(col("rest"), col("size") + col("smallest"), threshold)
    is_outsider = (col("component") != col("largest")).alias("is_outsider")
    unresolved = (
        assigned.join(cross_component_shingles, "shingle")
        .filter(can_match)
        .select(*assigned.columns, "members", is_outsider)
    )
    return materialize(
        unresolved, pairs=F.sum(when(col("is_outsider"), col("members").cast("double")))
    )


def _find_components(sets: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Find the connected components of the similarity graph, skipping pairs already known to be connected.

    A near-duplicate cluster has quadratically many edges, but one per member is enough to connect it. Each document is
    therefore compared with one anchor first, repeating while that halves the remaining pairs. The rest are then joined.
    """

    def compute_components(scored_pairs: DataFrame) -> DataFrame:
        return connected_components(
            scored_pairs.filter(isnotnull("similarity")).select(*PAIR_KEY)
        )

    postings = _build_prefix_postings(sets, threshold).withColumn(
        "component", col("doc_id")
    )
    checked_pairs = None
    prev_pair_count = np.inf
    while True:
        scored_pairs = _verify(
            _anchor_pairs(postings, checked_pairs, threshold), sets, threshold, width
        )
        checked_pairs = (
            scored_pairs.frame
            if checked_pairs is None
            else checked_pairs.union(scored_pairs.frame)
        )
        components = compute_components(checked_pairs)
        unresolved = _get_unresolved_postings(postings, components, threshold)
        postings = unresolved.frame
        pair_count = unresolved.totals["pairs"] or 0
        if (
            pair_count <= SMALL_PAIR_COUNT * unresolved.rows
            or pair_count > prev_pair_count / 2
        ):
            break
        prev_pair_count = pair_count
    if not pair_count:
        return components
    candidates = _join_prefixes(postings.filter("is_outsider"), postings, threshold)
    scored_pairs = _verify(
        candidates.join(checked_pairs, PAIR_KEY, "left_anti"), sets, threshold, width
    )
    return (
        compute_components(checked_pairs.union(scored_pairs.frame))
        if scored_pairs.totals["links"]
        else components
    )


def _prepare(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return shingle counts per distinct text, the matchable sets and texts, and a duplicate-to-original mapping."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie in (0, 1]"
        )
    deduped_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    fingerprints = deduped_docs.select(
        "doc_id", *fingerprint("text"), octet_length("text").alias("bytes")
    )
    fingerprints = materialize(fingerprints, text_bytes=F.sum("bytes"))
    groups = find_duplicate_groups(fingerprints.frame, "doc_id")
    duplicates = groups.derive(
        groups.frame.filter(col("doc_id") != col("original")).select(
            "doc_id", "original"
        )
    )
    distinct_docs = join_by_id(deduped_docs, duplicates, "doc_id", "left_anti")
    sets = materialize_in_small_batches(
        build_frequency_ordered_sets(
            distinct_docs, fingerprints.totals["text_bytes"] or 0, width, threshold
        )
    )
    matchable = sets.frame.filter(size("shared") > 0)
    texts = join_by_id(
        deduped_docs, materialize(matchable.select("doc_id")), "doc_id", "left_semi"
    )
    return (
        sets.frame.select("doc_id", "size"),
        materialize(matchable.join(texts, "doc_id")).frame,
        duplicates.frame,
    )


def _propagate_to_duplicates(
    originals: DataFrame, duplicates: DataFrame, name: str
) -> DataFrame:
    """Propagate ``(doc_id, n_shingles, name)`` to duplicates. Those without shingles use their own id for ``name``."""
    joined = duplicates.toDF("copy", "doc_id").join(originals, "doc_id")
    return originals.union(
        joined.select(
            "copy",
            "n_shingles",
            when(col("n_shingles") > 0, col(name)).otherwise(col("copy")),
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows into ``(doc_id, n_shingles, component_id)``, using each component's lowest id.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    """
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator()
    path = new_scratch_path(spark, "text-classes")
    with scratch_scope(spark):
        sizes, sets, duplicates = _prepare(docs, width, exact_threshold)
        assigned = sizes.join(
            _find_components(sets, exact_threshold, width).toDF("doc_id", "lowest"),
            "doc_id",
            "left",
        )
        component = coalesce("lowest", "doc_id").alias("component_id")
        originals = assigned.select(
            "doc_id", col("size").alias("n_shingles"), component
        )
        return save_table(
            _propagate_to_duplicates(
                materialize(originals).frame, duplicates, "component_id"
            ),
            path,
        ).frame


@dataclass(frozen=True)
class SimilarPairs:
    """Join result: ``(doc_a, doc_b, similarity)`` pairs of originals and ``(doc_id, n_shingles, original)`` members."""

    pairs: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, n_links)``, the number of other documents each one matches, including exact duplicates."""
        group_sizes = self.members.groupBy("original").count()
        edges = (
            self.pairs.select(*PAIR_KEY)
            .union(self.pairs.select(*reversed(PAIR_KEY)))
            .toDF("near", "original")
        )
        neighbor_sizes = group_sizes.union(
            edges.join(group_sizes, "original").select("near", "count")
        )
        counts = materialize(
            neighbor_sizes.groupBy("original").agg(
                (F.sum("count") - 1).alias("n_links")
            )
        ).frame
        return self.members.join(counts, "original").select("doc_id", "n_links")


def find_similar_pairs(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, width: int = SHINGLE_WORDS
) -> SimilarPairs:
    """Run the full similarity join to get every pair. Output grows quadratically with near-duplicate cluster size."""
    exact_threshold = Fraction(threshold).limit_denominator()
    sizes, sets, duplicates = _prepare(docs, width, exact_threshold)
    postings = _build_prefix_postings(sets, exact_threshold).withColumn(
        "component", col("doc_id")
    )
    # The smaller set of a pair must share a larger fraction of its shingles, so one side can use a shorter prefix.
    indexed = postings.filter(
        _meets_threshold(col("rest"), 2 * col("size"), exact_threshold)
    )
    scored_pairs = _verify(
        _join_prefixes(indexed, postings, exact_threshold), sets, exact_threshold, width
    ).frame
    originals = sizes.select(
        "doc_id", col("size").alias("n_shingles"), col("doc_id").alias("original")
    )
    return SimilarPairs(
        scored_pairs.filter(isnotnull("similarity")),
        _propagate_to_duplicates(originals, duplicates, "original"),
    )
