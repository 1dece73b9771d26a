"""Text features for the quality model: character, word and line statistics, plus a hashed bag-of-words sketch.

No feature needs a word list, so one model works for all languages. Values range from -1 to about 1. Proportions are
square-root transformed to spread out the small values where low-quality text starts to differ from prose.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastegraph.llm.arrays import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    run_bounds,
    split_words,
    text_bytes,
)

# ASCII character classes. Two more classes cover the remaining ASCII characters and non-ASCII bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\_=~",
    "<>[]{}",
    "#$%&*+@^`",
)
NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2

# Lower bounds of the word length bins, in bytes.
WORD_LENGTH_BINS = (1, 2, 4, 7, 12, 24)
NGRAM_SIZES = (1, 2, 4, 8)

# Signed feature hashing of words. The weight is low so that the model needs many labels before it relies on the sketch.
SKETCH_SIZE = 128
SKETCH_WEIGHT = 0.25

# Divisor for log counts, chosen so that a long book scales to about 1.
LOG_SCALE = 13

_BYTE_TO_CLASS = bytes(
    next(
        (index for index, chars in enumerate(CHARACTER_CLASSES) if chr(byte) in chars),
        NUM_CHARACTER_CLASSES - 1 - (byte < 128),
    )
    for byte in range(256)
)


def _text_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


def _category_shares(
    categories: np.ndarray, width: int, counts: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's items in each category. ``counts`` is the number of items per text."""
    histogram = np.bincount(
        _text_indices(counts) * width + categories, minlength=len(counts) * width
    )
    return histogram.reshape(-1, width) / np.maximum(counts, 1)[:, None]


def _count_items_per_text(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, top 40 hash bits and occurrence count of each distinct item in each text."""
    keys = np.sort(text_idx.astype(np.uint64) << 40 | hashes >> 24).view(np.int64)
    bounds = run_bounds(keys)
    return *np.divmod(keys[bounds[:-1]], 2**40), np.diff(bounds)


def _repeated_share(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in the same text."""
    item_text_idx, _, counts = _count_items_per_text(hashes, text_idx)
    return np.bincount(item_text_idx, counts - 1, num_texts) / np.maximum(
        np.bincount(text_idx, minlength=num_texts), 1
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_pylist()), np.uint64
    )


def _repetition_features(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return each text's duplicate n-gram fraction for each n-gram size. An n-gram is hashed from its two halves."""
    features = []
    for size in NGRAM_SIZES:
        in_same_text = text_idx[: len(hashes)] == text_idx[size - 1 :]
        features.append(
            _repeated_share(
                hashes[in_same_text], text_idx[size - 1 :][in_same_text], num_texts
            )
        )
        hashes = (hashes[:-size] ^ hashes[:-size] >> 29) * (2 * size + 1) + hashes[
            size:
        ]
    return features


def _word_features(words: TokenizedTexts) -> list[np.ndarray]:
    num_texts = len(words.counts)
    text_idx = _text_indices(words.counts)
    hashes = _hash_values(words.vocabulary)[words.codes]
    length_bins = (
        np.searchsorted(
            WORD_LENGTH_BINS, pc.binary_length(words.vocabulary).to_numpy(), "right"
        )
        - 1
    )
    term_text_idx, term_hashes, term_freqs = _count_items_per_text(hashes, text_idx)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, term_text_idx, term_freqs - 1)

    sign, bucket = np.divmod(term_hashes % (2 * SKETCH_SIZE), SKETCH_SIZE)
    sketch = np.bincount(
        term_text_idx * SKETCH_SIZE + bucket,
        (1 - 2 * sign) * np.sqrt(term_freqs),
        num_texts * SKETCH_SIZE,
    )
    num_words = np.maximum(words.counts, 1)
    return [
        np.log1p(words.counts) / LOG_SCALE,
        1 / np.sqrt(num_words),
        np.sqrt(
            _category_shares(
                length_bins[words.codes], len(WORD_LENGTH_BINS), words.counts
            )
        ),
        np.sqrt(max_repeats / num_words),
        *_repetition_features(hashes, text_idx, num_texts),
        SKETCH_WEIGHT * sketch.reshape(num_texts, -1) / np.sqrt(num_words)[:, None],
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    lines = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), b"\n")
    lengths = pc.binary_length(lines.flatten()).to_numpy()
    text_idx = pc.list_parent_indices(lines).to_numpy()[lengths > 0]
    line_counts, total_bytes = (
        np.bincount(text_idx, weights, len(texts))
        for weights in (None, lengths[lengths > 0])
    )
    duplicate_fraction = _repeated_share(
        _hash_values(lines.flatten())[lengths > 0], text_idx, len(texts)
    )
    return [
        np.log1p(total_bytes / np.maximum(line_counts, 1)) / LOG_SCALE,
        duplicate_fraction,
    ]


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per full text, and a mask of the texts that contain at least one word."""
    char_classes, offsets = text_bytes(texts, _BYTE_TO_CLASS)
    words = split_words(texts, ALPHANUMERIC_TABLE)
    char_features = np.sqrt(
        _category_shares(
            np.frombuffer(char_classes, np.uint8),
            NUM_CHARACTER_CLASSES,
            np.diff(offsets),
        )
    )
    return (
        np.column_stack(
            [char_features, *_line_features(texts), *_word_features(words)]
        ),
        words.counts > 0,
    )


NUM_FEATURES = extract_text_features(pa.array([""]))[0].shape[1]
