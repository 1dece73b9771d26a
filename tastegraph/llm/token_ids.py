"""Encoding texts inside tasks with a tokenizer of the ``tokenizers`` library."""

import itertools
import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tastegraph.llm.arrays import (
    as_blobs,
    lengths_to_offsets,
    split_words,
    to_python_strings,
)

# A task forgets the words that it has encoded when they become more than this.
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 1024
CLOSING_PUNCTUATION = ".,;:!?"

# A tokenizer that heeds case or white space, or looks beyond a word, encodes this differently word by word.
WHITESPACE_PROBE_TEXT = (
    " Well, NO... It's 42  o'clock,\tisn't it?\r\n\nNew\u00a0York \u0301e ΟΔΟΣ 東京 . "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts, without added special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A model's cache of words outlives the model, so a worker would grow by some megabytes with every task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.highest_id = max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        ]
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.array(
            [*map(len, ids)]
        )


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)


def _split_stem_and_punctuation(words: pa.Array) -> pa.Array:
    """Two parts per word: its stem, in lower case if it is plain ASCII, and the punctuation after its last letter."""
    bounds, data = _offsets(words), words.buffers()[2]
    stems = pc.ascii_rtrim(words, CLOSING_PUNCTUATION)
    ends_in_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    cuts = np.repeat(bounds, 2)[:-1]
    cuts[1::2] += pc.binary_length(pc.if_else(ends_in_letter, stems, words)).to_numpy()
    parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), data)
    return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)


class CachedWordEncoder(TextEncoder):
    """Gives the same ids, but encodes each word only once, whatever its case and closing punctuation.

    That takes a tokenizer that folds case, drops white space, and never joins a word to what stands beside it. Ids are
    kept as binary values, so that looking up a text's words already lays its ids end to end.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        is_plain = pc.ascii_is_alpha(parts)
        merge = self.tokenizer.model.tokenize
        # Lower-case letters need neither normalising nor splitting.
        plain = (
            array("I", [token.id for token in merge(part)]).tobytes()
            for part in to_python_strings(parts.filter(is_plain))
        )
        others = to_python_strings(parts.filter(pc.invert(is_plain)))
        encoded = self.tokenizer.encode(
            others, is_pretokenized=True, add_special_tokens=False
        )
        cuts = np.searchsorted(encoded.word_ids, np.arange(len(others) + 1))
        both = pa.concat_arrays(
            [
                as_blobs(np.array(encoded.ids, np.uint32), cuts),
                pa.array(plain, pa.binary()),
            ]
        )
        return both.take(np.argsort(pc.sort_indices(is_plain)))

    def _look_up(self, parts: pa.Array) -> pa.Array:
        if len(self.known) > MAX_CACHED_WORDS:
            self._forget()
        coded = pa.concat_arrays([self.known, parts]).dictionary_encode()
        starts = range(len(self.known), len(coded.dictionary), WORDS_PER_CALL)
        new_ids = [
            self._encode_parts(coded.dictionary[start : start + WORDS_PER_CALL])
            for start in starts
        ]
        places = coded.indices[len(self.known) :]
        self.known, self.known_ids = coded.dictionary, pa.concat_arrays(
            [self.known_ids, *new_ids]
        )
        return self.known_ids.take(places)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        of_parts = self._look_up(_split_stem_and_punctuation(words.vocabulary))
        of_words = as_blobs(
            np.frombuffer(of_parts.buffers()[2], np.uint8), _offsets(of_parts)[::2]
        ).take(words.codes)
        bounds = _offsets(of_words)[lengths_to_offsets(words.counts)] // 4
        return np.frombuffer(of_words.buffers()[2], np.uint32, bounds[-1]), np.diff(
            bounds
        )


@dataclass(frozen=True)
class TokenizerFile:
    """The definition of a tokenizer. It travels with the tasks, so executors need no copy of the file."""

    definition: str
    by_word: bool = False

    @classmethod
    def load(cls, path: str, by_word: bool = False) -> "TokenizerFile":
        """Read a tokenizer's JSON file. ``by_word`` is several times faster, for those that ``WordEncoder`` suits."""
        definition = Path(path).read_text(encoding="utf-8")
        sample = pa.array([WHITESPACE_PROBE_TEXT])
        if by_word:
            encoder = CachedWordEncoder(definition)
            if not np.array_equal(
                encoder.encode(sample)[0], TextEncoder.encode(encoder, sample)[0]
            ):
                raise ValueError(f"{path} gives other ids when it encodes word by word")
        return cls(definition, by_word)

    def encoder(self) -> TextEncoder:
        """A new encoder, for one task."""
        return (CachedWordEncoder if self.by_word else TextEncoder)(self.definition)
