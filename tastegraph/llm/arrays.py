"""NumPy and Arrow array helpers for executor-side code."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 4096

# Byte translation tables for ``split_words``. Both lowercase A-Z; the second also treats every non-alphanumeric ASCII
# character as a word delimiter.
LOWER_CASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE_TABLE
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which hashes integers."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is less than ``target_size``."""
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def _release_memory() -> None:
    """Release unused allocator memory.

    Workers are reused across operators, and the Arrow and NumPy allocators would otherwise each hold their peak usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``limit`` bytes of ``column`` and at most ``SLICE_ROWS`` rows each."""
    _release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(
            np.maximum(sizes, -(-limit // SLICE_ROWS)), limit
        ):
            yield batch[row_slice]
        del batch
        _release_memory()


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    raw_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in raw_bytes]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary blob, which Spark transfers without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def decode_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary blobs into a flat array and the element count of each blob."""
    lengths = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype), lengths


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``counts`` holds the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def text_bytes(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, translated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    _, offsets, data = (texts := texts.cast(pa.string()).fill_null("")).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes().translate(translation_table),
        offsets - offsets[0],
    )


def _translate_texts(texts: pa.Array, translation_table: bytes | None) -> pa.Array:
    data, offsets = text_bytes(texts, translation_table)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> TokenizedTexts:
    """Apply the byte translation table and tokenize on ASCII whitespace. Nulls produce no tokens."""
    tokens = pc.ascii_split_whitespace(_translate_texts(texts, translation_table))
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty tokens.
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        np.diff(offsets - np.searchsorted(empty_idx, offsets)),
    )
