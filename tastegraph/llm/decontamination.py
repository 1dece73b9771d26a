"""Detect benchmark passages in training text using a positional inverted index.

The index is partitioned by document: each segment holds several megabytes of whole documents, with a posting list of
positions for each word. Posting lists therefore don't grow with the corpus, even for frequent words, and building the
index needs no shuffle. A search reads the benchmark's posting lists and intersects them per segment, rarest term first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
)

from tastegraph.functions.numbers import hash_bucket, coalesce_zero
from tastegraph.llm.arrays import (
    ALPHANUMERIC_TABLE,
    as_blobs,
    decode_blobs,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    slice_batches,
    split_words,
)
from tastegraph.llm.frames import (
    apply_to_groups,
    with_small_arrow_batches,
    deduplicate_by_id,
)
from tastegraph.sources import folders
from tastegraph.sources.scratch import (
    materialize,
    save_table,
    new_scratch_path,
    scratch_scope,
)

WINDOW_WORDS = 10
SEGMENT_BYTES = 16 * 2**20

# Benchmarks are searched in blocks of roughly this many bytes to limit the broadcast size.
ITEM_BLOCK_BYTES = 16 * 2**20

# Number of window words, and of candidate positions, that a task processes at a time.
CHUNK_SIZE = 2**19

# Sentinel term that is never a word. Each segment has one such row, listing its documents and their lengths.
DIRECTORY_TERM = ""
POSTINGS_SCHEMA = "segment bigint, term string, positions binary, doc_ids array<bigint>, lengths array<bigint>"

POSITION_BITS = 32
NO_POSITION = np.iinfo(np.int64).max


def _index_segment(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    column_names = ["segment", "term", "positions", "doc_ids", "lengths"]
    list_type = pa.list_(pa.int64())
    words = split_words(docs["text"], ALPHANUMERIC_TABLE)
    doc_ids = docs["doc_id"].to_numpy()
    directory_columns = [
        pa.array([values], list_type) for values in (doc_ids, words.counts)
    ]
    yield pa.record_batch(
        [doc_ids[:1], [DIRECTORY_TERM], [b""], *directory_columns], column_names
    )

    postings = np.left_shift(words.codes, POSITION_BITS, dtype=np.int64)
    postings |= np.arange(len(postings), dtype=np.int32)
    postings.sort()
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    terms = words.vocabulary.filter(counts > 0)
    positions = as_blobs(postings.astype("<u4"), lengths_to_offsets(counts[counts > 0]))
    nulls = pa.nulls(len(terms), list_type)
    yield pa.record_batch(
        [np.full(len(terms), doc_ids[0]), terms, positions, nulls, nulls], column_names
    )


def _build_index_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text", SEGMENT_BYTES):
        yield from _index_segment(docs)


class _Segment:
    """One segment's posting lists for the query terms, stored as a sorted array of packed (term id, position) keys."""

    def __init__(self, rows: pa.Table, terms: int):
        directory = rows.filter(pc.is_valid(rows["doc_ids"]))
        self.doc_ids = pc.list_flatten(directory["doc_ids"]).to_numpy()
        self.doc_starts = lengths_to_offsets(
            pc.list_flatten(directory["lengths"]).to_numpy()
        )
        rows = rows.sort_by("term_no")
        positions, lengths = decode_blobs(rows["positions"], "<u4")
        keys = (
            np.repeat(rows["term_no"].to_numpy(), lengths) << POSITION_BITS | positions
        )
        self.keys = np.append(keys, NO_POSITION)
        self.list_starts = self.keys.searchsorted(np.arange(terms + 1) << POSITION_BITS)
        self.frequency = np.diff(self.list_starts)

    def next_position(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``, or a position past the segment if none."""
        base = term << POSITION_BITS
        return self.keys[self.keys.searchsorted(base + position)] - base

    def doc_at(self, position: np.ndarray) -> np.ndarray:
        return self.doc_starts.searchsorted(position, "right") - 1

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(window, start, end)`` for in-order matches within a document, with at most ``slop`` extra words."""
        by_rarity = np.argsort(self.frequency[windows], axis=1, kind="stable")
        rarest_terms = windows[np.arange(len(windows)), by_rarity[:, 0]]
        for chunk in chunk_by_size(
            self.frequency[rarest_terms] * (slop + 1), CHUNK_SIZE
        ):
            counts = self.frequency[rarest_terms[chunk]]
            window = np.repeat(np.arange(chunk.start, chunk.stop), counts)
            anchor = (
                self.keys[concat_ranges(self.list_starts[rarest_terms[chunk]], counts)]
                % 2**POSITION_BITS
            )
            start = (
                (anchor - by_rarity[window, 0])[:, None] - np.arange(slop + 1)
            ).ravel()
            window = np.repeat(window, slop + 1)[start >= 0]
            start = start[start >= 0]
            for offsets in by_rarity.T[1:]:
                expected_pos = start + offsets[window]
                within_slop = (
                    self.next_position(windows[window, offsets[window]], expected_pos)
                    <= expected_pos + slop
                )
                window = window[within_slop]
                start = start[within_slop]
            end = start
            for offset, terms in enumerate(windows.T):
                next_pos = self.next_position(terms[window], end)
                in_order = next_pos <= start + offset + (slop if offset else 0)
                window = window[in_order]
                start = start[in_order]
                end = next_pos[in_order] + 1
            in_one_document = self.doc_at(start) == self.doc_at(end - 1)
            yield window[in_one_document], start[in_one_document], end[in_one_document]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each label. The three rows of ``spans`` are label, start and end."""
    label, start, end = spans[:, np.lexsort(spans[1::-1])]
    running_max_end = np.maximum.accumulate(label << POSITION_BITS | end)
    group_starts = np.flatnonzero(
        (label << POSITION_BITS | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            label[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _search_segment(
    rows: pa.Table, encoded_items: tuple, width: int, slop: int
) -> pa.Table:
    item_ids, term_ids, word_counts, num_terms = encoded_items
    segment = _Segment(rows, num_terms)
    spans = [np.empty((3, 0), np.int64)]
    item_starts = lengths_to_offsets(word_counts)
    widths = np.minimum(word_counts, width)
    cumulative_missing = lengths_to_offsets(segment.frequency[term_ids] == 0)
    for size in np.unique(widths[widths > 0]):
        same_width_items = np.flatnonzero(widths == size)
        window_starts = concat_ranges(
            item_starts[same_width_items], word_counts[same_width_items] - size + 1
        )
        window_starts = window_starts[
            cumulative_missing[window_starts + size]
            == cumulative_missing[window_starts]
        ]
        for chunk in chunk_by_size(np.full(len(window_starts), size), CHUNK_SIZE):
            item_idx = item_starts.searchsorted(window_starts[chunk], "right") - 1
            windows = term_ids[window_starts[chunk, None] + np.arange(size)].astype(
                np.int64
            )
            for window, start, end in segment.occurrences(windows, slop):
                spans.append(
                    _merge_overlapping_spans(
                        np.stack(
                            [2 * item_idx[window] + (end - start == size), start, end]
                        )
                    )
                )
    label, start, end = _merge_overlapping_spans(np.hstack(spans))
    doc_idx = segment.doc_at(start)
    return pa.table(
        {
            "doc_id": segment.doc_ids[doc_idx],
            "item_id": item_ids.take(label // 2),
            "first_word": start - segment.doc_starts[doc_idx],
            "end_word": end - segment.doc_starts[doc_idx],
            "is_exact": label % 2 == 1,
        }
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings for every word in a corpus. An index can be reused across benchmarks."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index ``(doc_id, text)`` rows into a new Parquet table.

        Null text has no words. Rows with a null id are dropped, and duplicate ids keep the text that sorts last.
        """
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
        with_small_arrow_batches(
            unique_docs.mapInArrow(_build_index_segments, POSTINGS_SCHEMA),
            SEGMENT_BYTES,
        ).write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index, raising ``FileNotFoundError`` if it was not fully written."""
        if not folders.is_write_complete(spark, path):
            raise FileNotFoundError(f"{path} is not a finished index")
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def _directories(self) -> DataFrame:
        return self.postings.filter(isnotnull("doc_ids"))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for every document."""
        return (
            self._directories()
            .select(inline(arrays_zip("doc_ids", "lengths")))
            .toDF("doc_id", "n_words")
        )

    def search(
        self,
        items: DataFrame,
        width: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Match windows of ``(item_id, text)`` rows and return ``(doc_id, item_id, first_word, end_word, is_exact)``.

        A window is ``width`` consecutive words of an item, or the whole item if it is shorter. An exact match is the
        contiguous phrase; a proximity match has its words in order with up to ``slop`` other words between them.
        Overlapping matches of the same item and type are merged. Word offsets are zero-based and ``end_word`` is
        exclusive. Items without words match nothing, duplicate rows count once, and a null ``item_id`` is preserved.
        """
        if width < 1 or slop < 0:
            raise ValueError(
                "a window needs at least one word, and slop must not be negative"
            )
        unique_items = materialize(items.select("item_id", "text").distinct())
        num_segments = self._directories().count()
        num_blocks = max(1, math.ceil(unique_items.size / block_bytes))
        blocks = (
            unique_items.frame.filter(hash_bucket(num_blocks, "item_id", "text") == i)
            for i in range(num_blocks)
        )
        return reduce(
            DataFrame.union,
            (self._search_block(block, num_segments, width, slop) for block in blocks),
        )

    def _search_block(
        self, block: DataFrame, num_segments: int, width: int, slop: int
    ) -> DataFrame:
        spark, items = block.sparkSession, block.toArrow()
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        terms = pa.concat_arrays(
            [words.vocabulary, pa.array([DIRECTORY_TERM])]
        ).unique()
        term_lookup = spark.createDataFrame(
            pa.table({"term": terms, "term_no": np.arange(len(terms))})
        )
        postings = self.postings.join(broadcast(term_lookup), "term").drop("term")
        broadcast_items = spark.sparkContext.broadcast(
            (items["item_id"].combine_chunks(), words.codes, words.counts, len(terms))
        )
        id_type = block.schema["item_id"].dataType.simpleString()
        schema = f"doc_id bigint, item_id {id_type}, first_word bigint, end_word bigint, is_exact boolean"

        def search(rows: pa.Table) -> pa.Table:
            return _search_segment(rows, broadcast_items.value, width, slop)

        matches = materialize(
            apply_to_groups(postings, "segment", num_segments, search, schema)
        ).frame
        broadcast_items.unpersist()
        return matches


def detect_contamination(
    docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` for every document, using a temporary index.

    ``n_hit`` counts the words covered by any match. ``item_ids`` holds the sorted distinct ids of matching items; an
    item with a null id counts towards ``n_hit`` but is not listed. See ``PositionalIndex`` for other edge cases.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "contamination")
    with scratch_scope(spark):
        index = PositionalIndex.build(docs, new_scratch_path(spark, "index"))
        preceding_spans = (
            Window.partitionBy("doc_id")
            .orderBy("first_word")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = col("end_word") - greatest(
            "first_word", F.max("end_word").over(preceding_spans)
        )
        spans = index.search(items, width, slop).withColumn(
            "fresh", greatest(newly_covered, lit(0))
        )
        hits = spans.groupBy("doc_id").agg(
            F.sum("fresh").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
        item_ids = sort_array(coalesce("item_ids", array())).alias("item_ids")
        result = (
            index.documents()
            .join(hits, "doc_id", "left")
            .select("doc_id", "n_words", coalesce_zero("n_hit"), item_ids)
        )
        return save_table(result, path).frame
