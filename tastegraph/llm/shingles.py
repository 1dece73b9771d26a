"""Word shingles for each document, ordered by ascending document frequency across the corpus.

Document frequencies are counted exactly, in two shuffles of packed arrays. Each block of documents pre-aggregates its
shingles and sends each one once to its hash bucket, so even a shingle present in every document does not cause skew.
Buckets respond only for shingles that occur in multiple documents, which are the minority.

An entry packs three fields into 64 bits: the shingle hash, ``REPEATED_FLAG`` and a slot. The slot is the index of the
only document in the block that contains the shingle or, if the flag is set, the count of such documents minus one.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tastegraph.llm.arrays import (
    LOWER_CASE_TABLE,
    SLICE_ROWS,
    as_blobs,
    as_lists,
    decode_blobs,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    slice_batches,
    sorted_distinct,
    split_words,
)
from tastegraph.llm.frames import apply_to_groups, estimate_group_count

REPEATED_FLAG = SLICE_ROWS
SLOT_MASK = REPEATED_FLAG - 1
HASH_SHIFT = REPEATED_FLAG.bit_length()
HASH_BITS = 64 - HASH_SHIFT

# Frequencies are quantized on a log scale for ordering. This resolution separates any two more than 1.1% apart.
STEPS_PER_DOUBLING = 64

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
MULTIPLIER = 0x9E3779B97F4A7C15

# Each block also emits a metadata message with its documents and the original entries that it pre-aggregated.
MESSAGE_SCHEMA = (
    "bucket int, block bigint, entries binary, frequencies binary, documents binary"
)
DOCUMENT_DTYPE = np.dtype([("doc_id", np.int64), ("size", np.int64)])


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of a text. A shorter text gives one shingle of all its words."""
    words = text.translate(LOWER_CASE_TABLE).split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _resolve_hash_collisions(entries: np.ndarray, collisions: np.ndarray) -> np.ndarray:
    """Add an entry for each of the ``collisions``, probing linearly for the next hash unused in the same text."""
    occupied = set(
        entries[np.isin(entries & SLOT_MASK, collisions & SLOT_MASK)].tolist()
    )
    for entry in collisions.tolist():
        while entry in occupied:
            entry = (entry + 2**HASH_SHIFT) % 2**64
        occupied.add(entry)
    return sorted_distinct(np.concatenate([entries, np.fromiter(occupied, np.uint64)]))


def shingle_entries(texts: pa.Array, width: int) -> np.ndarray:
    """Return sorted entries for ``texts``, exactly one per member of each text's ``shingle_set``.

    Hash collisions within a text are resolved by linear probing, so set sizes are exact and the entries never
    underestimate the shingle overlap between two texts.
    """
    words = split_words(texts, LOWER_CASE_TABLE)
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    starts = lengths_to_offsets(words.counts + width)
    codes = np.full(starts[-1] + width, -1, np.int32)
    codes[concat_ranges(starts[:-1], words.counts)] = words.codes
    word_hashes = np.fromiter(
        [*map(xxhash.xxh3_64_intdigest, vocabulary), 0], np.uint64
    )[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 32
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= MULTIPLIER

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    positions = concat_ranges(starts[:-1], counts)
    entries = hashes[positions] >> HASH_SHIFT << HASH_SHIFT | np.repeat(
        np.arange(len(texts), dtype=np.uint64), counts
    )
    order = np.argsort(entries)
    entries = entries[order]
    positions = positions[order]
    duplicate_idx = np.flatnonzero(entries[1:] == entries[:-1])
    distinct = np.delete(entries, duplicate_idx)
    first = positions[duplicate_idx]
    second = positions[duplicate_idx + 1]
    is_collision = np.any(
        [codes[first + i] != codes[second + i] for i in range(width)], axis=0
    )
    if not is_collision.any():
        return distinct
    collision_idx = np.flatnonzero(
        np.isin(entries, entries[duplicate_idx[is_collision]])
    )
    entry_words = np.column_stack(
        [
            entries[collision_idx].view(np.int64),
            codes[positions[collision_idx, None] + np.arange(width)],
        ]
    )
    collisions = np.unique(entry_words, axis=0)[:, 0].astype(np.uint64)
    return _resolve_hash_collisions(
        distinct, np.delete(collisions, run_bounds(collisions)[:-1])
    )


def _build_messages(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    entries: pa.Array,
    **parts: pa.Array
) -> pa.Table:
    nulls = pa.nulls(len(entries), pa.binary())
    keys = {
        "bucket": np.full(len(entries), bucket, np.int32),
        "block": np.full(len(entries), block, np.int64),
    }
    return pa.table(
        {**keys, "entries": entries, "frequencies": nulls, "documents": nulls, **parts}
    )


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, "text"):
        doc_entries = shingle_entries(block["text"], width)
        bounds = run_bounds(doc_entries >> HASH_SHIFT)
        entries = doc_entries[bounds[:-1]]
        doc_counts = np.diff(bounds)
        repeated_idx = np.flatnonzero(doc_counts > 1)
        entries[repeated_idx] = entries[repeated_idx] >> HASH_SHIFT << HASH_SHIFT | (
            REPEATED_FLAG + doc_counts[repeated_idx] - 1
        ).view(np.uint64)

        documents = np.empty(len(block), DOCUMENT_DTYPE)
        documents["doc_id"] = block["doc_id"].to_numpy()
        documents["size"] = np.bincount(
            (doc_entries & SLOT_MASK).view(np.int64), minlength=len(block)
        )
        block_id = int(documents["doc_id"][0])
        bucket = (entries >> 32) * num_buckets >> 32
        bucket_bounds = run_bounds(bucket)
        yield from _build_messages(
            bucket[bucket_bounds[:-1]], block_id, as_blobs(entries, bucket_bounds)
        ).to_batches()
        local_entries = pa.array(
            [doc_entries[np.repeat(doc_counts > 1, doc_counts)].tobytes()]
        )
        metadata_bucket = xxhash.xxh3_64_intdigest(str(block_id).encode()) % num_buckets
        yield from _build_messages(
            metadata_bucket,
            block_id,
            local_entries,
            documents=pa.array([documents.tobytes()]),
        ).to_batches()


def _split_metadata_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_metadata = pc.is_valid(messages["documents"])
    return messages.filter(is_metadata), messages.filter(pc.invert(is_metadata))


def _answer_frequency_requests(bucket: pa.Table) -> pa.Table:
    metadata, requests = _split_metadata_messages(bucket)
    entries, lengths = decode_blobs(requests["entries"], np.uint64)
    order = np.argsort(entries)
    sorted_entries = entries[order]
    bounds = run_bounds(sorted_entries >> HASH_SHIFT)
    cumulative_docs = lengths_to_offsets(
        np.where(sorted_entries & REPEATED_FLAG, (sorted_entries & SLOT_MASK) + 1, 1)
    )
    doc_freqs = np.empty(len(entries), np.int64)
    doc_freqs[order] = np.repeat(np.diff(cumulative_docs[bounds]), np.diff(bounds))

    shared_idx = np.flatnonzero(doc_freqs > 1)
    log_freqs = np.rint(STEPS_PER_DOUBLING * np.log2(doc_freqs[shared_idx])).astype(
        np.uint16
    )
    offsets = np.searchsorted(shared_idx, lengths_to_offsets(lengths))
    block_ids = requests["block"].to_numpy()
    responses = _build_messages(
        0,
        block_ids,
        as_blobs(entries[shared_idx], offsets),
        frequencies=as_blobs(log_freqs, offsets),
    )
    return pa.concat_tables(
        [metadata.cast(responses.schema), responses.filter(np.diff(offsets) > 0)]
    )


def _assemble_shingle_sets(block: pa.Table, threshold: Fraction) -> pa.Table:
    metadata, responses = _split_metadata_messages(block)
    documents = decode_blobs(metadata["documents"], DOCUMENT_DTYPE)[0]
    local_entries = decode_blobs(metadata["entries"], np.uint64)[0]
    entries = decode_blobs(responses["entries"], np.uint64)[0]
    log_freqs = decode_blobs(responses["frequencies"], np.uint16)[0]
    is_single = entries & REPEATED_FLAG == 0
    repeated_idx = np.flatnonzero(~is_single)
    repeated_idx = repeated_idx[np.argsort(entries[repeated_idx])]
    log_freqs = np.concatenate(
        [
            log_freqs[is_single],
            log_freqs[
                repeated_idx[np.searchsorted(entries[repeated_idx], local_entries)]
            ],
        ]
    ).astype(np.int64)
    entries = np.concatenate([entries[is_single], local_entries])

    doc_idx = (entries & SLOT_MASK).astype(np.int16)
    shingle_keys = log_freqs << HASH_BITS | (entries >> HASH_SHIFT).view(np.int64)
    shared_counts = np.bincount(doc_idx, minlength=len(documents))
    is_candidate = (
        shared_counts * threshold.denominator >= documents["size"] * threshold.numerator
    )
    selected_idx = np.flatnonzero(is_candidate[doc_idx])
    selected_idx = selected_idx[np.argsort(shingle_keys[selected_idx])]
    selected_idx = selected_idx[np.argsort(doc_idx[selected_idx], kind="stable")]
    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "size": documents["size"].copy(),
            "commonness": np.bincount(doc_idx, log_freqs, len(documents))
            / np.maximum(documents["size"], 1),
            "shared": as_lists(
                shingle_keys[selected_idx],
                lengths_to_offsets(shared_counts * is_candidate),
            ),
        }
    )


def build_frequency_ordered_sets(
    docs: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size, commonness, shared)`` for ``(doc_id, text)`` rows with unique ids.

    ``text_bytes`` is the approximate total size of the texts.

    ``size`` counts a document's distinct shingles, and ``commonness`` is their mean log frequency. ``shared`` lists
    those that also occur in other documents, as integer keys sorted from rare to frequent. It is empty if there are
    too few to reach the similarity ``threshold`` with any document. The keys are hashes, so they can overstate overlap.
    """
    num_groups = estimate_group_count(docs.sparkSession, 2 * text_bytes)
    # Sort so that a retried task splits its rows into the same blocks.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    requests = sorted_docs.mapInArrow(
        lambda batches: _emit_frequency_requests(batches, width, num_groups),
        MESSAGE_SCHEMA,
    )
    responses = apply_to_groups(
        requests, "bucket", num_groups, _answer_frequency_requests, MESSAGE_SCHEMA
    )
    schema = "doc_id bigint, size bigint, commonness double, shared array<bigint>"
    return apply_to_groups(
        responses,
        "block",
        num_groups,
        lambda block: _assemble_shingle_sets(block, threshold),
        schema,
    )
