"""Exact BM25 search for a set of query items, over FP-trees of document term vectors.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Below, N is the document
count, L the total term count, df the document frequency, tf the term frequency and n the document length. Everything
except the logarithm uses integer arithmetic that rounds down, so scores are reproducible on any cluster::

    weight = 1000 * ln((2 N + 2) / (2 df + 1))
    norm   = 75 + 25 n N / L
    score  = sum over the item's terms, repeats included, of weight * (10^9 tf / (1000 tf + 12 norm))

The corpus is scanned once and reduced to the query terms. The vectors are not shuffled: each task builds and searches
trees over its own partition, so no term or duplicate group becomes a hot key. The search runs in waves of increasing
size, and the top-k results of earlier waves provide the pruning thresholds for all tasks.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, isnotnull, lit, octet_length

from tastegraph.functions.numbers import hash_bucket, unit_hash
from tastegraph.llm.arrays import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    as_blobs,
    decode_blobs,
    lengths_to_offsets,
    chunk_by_size,
    slice_batches,
    split_words,
)
from tastegraph.llm.fp_tree import (
    NO_DOC_ID,
    FpTree,
    QueryItems,
    TopKResults,
    build_term_vectors,
)
from tastegraph.llm.frames import (
    with_small_arrow_batches,
    materialize_in_small_batches,
    deduplicate_by_id,
)
from tastegraph.operators.groups import top_k
from tastegraph.sources.scratch import (
    Stored,
    materialize,
    save_table,
    new_scratch_path,
    scratch_scope,
)

LENGTH_PERCENT = 25

# Approximate size of each block of query items that is collected and broadcast, including their top-k results.
ITEM_BLOCK_BYTES = 16 * 2**20
TOP_K_ENTRY_BYTES = 24

# Items are searched in groups of about GROUP_TERMS terms. Trees are sized to hold at most TREE_CELLS node counts.
GROUP_TERMS = 8192
TREE_CELLS = 2**26

FIRST_WAVE_DOCS = 2**14
WAVE_GROWTH_FACTOR = 16

VECTORS_SCHEMA = "doc_id bigint, n_terms bigint, terms binary, counts binary"
HITS_SCHEMA = "item bigint, doc_id bigint, score bigint"


def _vectorize_words(
    words: TokenizedTexts, word_to_term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build term vectors from tokenized texts, dropping words whose term id is -1."""
    terms = word_to_term[words.codes]
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    return build_term_vectors(
        text_indices[terms >= 0], terms[terms >= 0], len(words.counts)
    )


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"], ALPHANUMERIC_TABLE)
        offsets, *vectors = _vectorize_words(
            words, pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        terms, counts = (
            as_blobs(values.astype(np.int32), offsets) for values in vectors
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_terms": words.counts,
                "terms": terms,
                "counts": counts,
            }
        )


def _document_frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(terms, np.int64)
        for batch in batches:
            doc_counts += np.bincount(
                decode_blobs(batch["terms"], np.int32)[0], minlength=terms
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    partials = with_small_arrow_batches(
        vectors.select("terms").mapInArrow(count_docs, "term bigint, holders bigint")
    )
    term_ids, doc_counts = partials.groupBy("term").sum("holders").toArrow().columns
    frequencies = np.zeros(terms, np.int64)
    frequencies[term_ids.to_numpy()] = doc_counts.to_numpy()
    return frequencies


def _build_tree(rows: pa.RecordBatch, place: np.ndarray) -> FpTree:
    """Build an FP-tree from term vectors, remapping each term to its frequency rank in ``place``."""
    (terms, lengths), (counts, _) = (
        decode_blobs(rows[name], np.int32) for name in ("terms", "counts")
    )
    order = np.argsort(np.repeat(np.arange(len(rows)), lengths) << 32 | place[terms])
    return FpTree(
        rows["doc_id"].to_numpy(),
        rows["norm"].to_numpy(),
        lengths,
        place[terms[order]],
        counts[order],
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    items: QueryItems,
    place: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition one tree at a time, carrying top-k results forward to prune later trees more aggressively."""
    groups = []
    for chunk in chunk_by_size(np.diff(items.starts), GROUP_TERMS):
        offsets = items.starts[chunk.start : chunk.stop + 1]
        group = QueryItems(
            offsets - offsets[0],
            items.terms[offsets[0] : offsets[-1]],
            items.weights[offsets[0] : offsets[-1]],
        )
        groups.append((chunk.start, group, TopKResults(k, *thresholds[:, chunk])))
    docs_per_tree = max(
        1, TREE_CELLS // (2 * max(len(group.terms) for _, group, _ in groups))
    )
    for batch in slice_batches(batches, "terms"):
        for start in range(0, len(batch), docs_per_tree):
            tree = _build_tree(batch.slice(start, docs_per_tree), place)
            for _, group, top_hits in groups:
                tree.search(group, top_hits)
    for item_offset, _, top_hits in groups:
        yield pa.record_batch(
            {
                "item": item_offset + top_hits.item,
                "doc_id": top_hits.doc_id,
                "score": top_hits.score,
            }
        )


def _split_into_waves(vectors: Stored) -> Iterator[DataFrame]:
    """Yield the non-empty vectors, with their length ``norm``, in waves of geometrically increasing size."""
    scaled_length = (col("n_terms").cast("decimal(19)") * LENGTH_PERCENT) * vectors.rows
    norm = (
        100
        - LENGTH_PERCENT
        + call_function("div", scaled_length, lit(vectors.totals["terms"]))
    )
    rows = vectors.frame.filter(octet_length("terms") > 0).withColumn("norm", norm)
    extra_waves = max(
        0, math.ceil(math.log(vectors.rows / FIRST_WAVE_DOCS, WAVE_GROWTH_FACTOR))
    )
    for low, high in itertools.pairwise(
        [
            0.0,
            *(
                WAVE_GROWTH_FACTOR**-remaining
                for remaining in range(extra_waves, -1, -1)
            ),
        ]
    ):
        yield rows.filter((col("draw") >= low) & (col("draw") < high)).select(
            "doc_id", "norm", "terms", "counts"
        )


def _materialize_doc_vectors(docs: DataFrame, vocabulary: pa.Array) -> Stored:
    """Materialize ``VECTORS_SCHEMA`` rows for documents with terms, ordered by ``draw``, with a ``terms`` total."""
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    vectors = docs.mapInArrow(
        lambda batches: _vectorize_batches(batches, broadcast.value), VECTORS_SCHEMA
    ).filter(col("n_terms") > 0)
    sorted_vectors = vectors.withColumn(
        "draw", unit_hash("doc_id")
    ).sortWithinPartitions("draw")
    table = materialize_in_small_batches(sorted_vectors, terms=F.sum("n_terms"))
    broadcast.unpersist()
    return table


def _update_top_k(
    top_hits: DataFrame, wave: DataFrame, items: QueryItems, place: np.ndarray, k: int
) -> DataFrame:
    """Merge one wave into ``top_hits``. The wave only needs to emit hits that outrank each item's current k-th hit."""
    kth_hits = top_hits.filter(col("position") == k).toArrow()
    thresholds = np.repeat([[0], [NO_DOC_ID]], len(items.starts) - 1, axis=1)
    thresholds[:, kth_hits["item"].to_numpy()] = (
        kth_hits["score"].to_numpy(),
        kth_hits["doc_id"].to_numpy(),
    )
    # Broadcast plain tuples: classes are pickled by name, and executors may not have this package installed.
    broadcast = wave.sparkSession.sparkContext.broadcast(
        (tuple(items), place, thresholds)
    )
    new_hits = wave.mapInArrow(
        lambda batches: _search_partition(
            batches, QueryItems(*broadcast.value[0]), *broadcast.value[1:], k
        ),
        HITS_SCHEMA,
    )
    merged = top_k(
        new_hits.union(top_hits.drop("position")),
        ["item"],
        [desc("score"), "doc_id"],
        k,
    )
    top_hits = materialize_in_small_batches(merged).frame
    broadcast.unpersist()
    return top_hits


def _search_block(docs: DataFrame, block: DataFrame, k: int) -> DataFrame:
    spark, texts = docs.sparkSession, block.toArrow()
    words = split_words(texts["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    vectors = _materialize_doc_vectors(docs, words.vocabulary)
    frequencies = _document_frequencies(vectors.frame, len(words.vocabulary))
    idf_ratios = (
        (2 * vectors.rows + 2) / (2 * doc_count + 1)
        for doc_count in frequencies.tolist()
    )
    weights = np.fromiter(
        (math.floor(1000 * math.log(ratio)) for ratio in idf_ratios), np.int64
    )
    term_ranks = np.argsort(np.argsort(-frequencies, kind="stable"))

    can_score = (frequencies > 0) & (weights > 0)
    offsets, terms, counts = _vectorize_words(
        words, np.where(can_score, np.arange(len(weights)), -1)
    )
    active_indices = np.flatnonzero(np.diff(offsets))
    items = QueryItems(
        lengths_to_offsets(np.diff(offsets)[active_indices]),
        term_ranks[terms],
        weights[terms] * counts,
    )
    top_hits = spark.createDataFrame([], f"{HITS_SCHEMA}, position int").limit(0)
    for wave in _split_into_waves(vectors) if len(active_indices) else ():
        top_hits = _update_top_k(top_hits, wave, items, term_ranks, k)

    item_ids = spark.createDataFrame(
        texts.select(["item_id"])
        .take(active_indices)
        .append_column("item", [np.arange(len(active_indices))])
    )
    return top_hits.join(F.broadcast(item_ids), "item").select(
        "item_id", col("position").alias("rank"), "doc_id", "score"
    )


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = ITEM_BLOCK_BYTES
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` ``(doc_id, text)`` rows per ``(item_id, text)``.

    Only positive scores are returned, so an item may have fewer than ``k`` hits or none. Ties go to the lower
    ``doc_id``. A null or empty text has no terms: such documents are excluded from N, and such items match nothing.
    Texts may have any length. In both inputs, rows with a null id are dropped, and duplicate ids keep the maximum
    text. An empty input returns no rows. Items are processed in blocks of about ``block_bytes``, with one corpus scan
    per block.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = docs.sparkSession
    deduped_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    deduped_items = materialize(
        items.filter(isnotnull("item_id"))
        .groupBy("item_id")
        .agg(F.max("text").alias("text"))
    )
    n_blocks = max(
        1,
        math.ceil(
            (deduped_items.size + deduped_items.rows * k * TOP_K_ENTRY_BYTES)
            / block_bytes
        ),
    )

    def search(block: int) -> DataFrame:
        path = new_scratch_path(spark, "search-results")
        block_items = deduped_items.frame.filter(
            hash_bucket(n_blocks, "item_id") == block
        )
        with scratch_scope(spark):
            return save_table(_search_block(deduped_docs, block_items, k), path).frame

    return reduce(DataFrame.union, map(search, range(n_blocks)))
