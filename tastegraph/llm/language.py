"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. A trigram vector binds its letter vectors, each rotated by its position.
A text vector bundles (sums) its distinct trigram vectors, and a language prototype bundles its text vectors.

A long random string contains many of a language's trigrams by chance, giving it a moderate cosine similarity with the
prototype. Unlike real text, however, it is equally similar to the language's mirror: the prototype of the same texts
reversed.
"""

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, pmod, sqrt, xxhash64
from pyspark.sql.types import StructType

from tastegraph.llm.arrays import (
    decode_blobs,
    slice_batches,
    sorted_distinct,
    to_python_strings,
)
from tastegraph.llm.frames import with_small_arrow_batches
from tastegraph.sources.tables import create_small_dataframe

UNDETERMINED = "und"
DIMENSIONS = 4096
NGRAM_SIZE = 3

# Every task receives all prototypes. Larger label sets are rejected because they cannot be real languages.
MAX_LANGUAGES = 4096

PROTOTYPES_SCHEMA = "lang string, prototype binary, mirror binary"

SYMBOL_BITS = 21
CODE_POINTS = 0x110000
GAP_SYMBOL = 0

# Maximum number of bits that can be summed in a uint8 without overflow.
BUNDLE_ROWS = 255

# FULL_EVIDENCE is the approximate minimum score and margin of a long text in a trained language. For n trigrams it is
# scaled by sqrt(n / (n + HALF_SATURATION_TRIGRAMS)). LANGUAGE_PRIOR_ODDS gives the prior odds that a text is language.
FULL_EVIDENCE = 0.14
HALF_SATURATION_TRIGRAMS = 25
LANGUAGE_PRIOR_ODDS = 100


class _Encoder:
    """Encodes texts as vectors. Signs are bit-packed, so binding by multiplication becomes XOR.

    Each task assigns symbol ids as it encounters letters, but a letter's vector depends only on the letter itself.
    """

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.symbol_of = np.full(CODE_POINTS, -1, np.int32)
        self.rotated = self._rotations([" "])

    def _rotations(self, letters: Sequence[str]) -> np.ndarray:
        digests = b"".join(
            hashlib.shake_128(letter.encode()).digest(self.dimensions // 8)
            for letter in letters
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(
            len(letters), self.dimensions // 8
        )
        return np.stack([np.roll(vectors, pos, axis=1) for pos in range(NGRAM_SIZE)])

    def _learn_symbols(self, code_points: np.ndarray) -> None:
        unseen = sorted_distinct(code_points[self.symbol_of.take(code_points) < 0])
        if len(unseen):
            letters = [
                code_point
                for code_point in unseen.tolist()
                if unicodedata.category(chr(code_point))[0] in "LM"
            ]
            self.symbol_of[unseen] = GAP_SYMBOL
            self.symbol_of[letters] = self.rotated.shape[1] + np.arange(len(letters))
            self.rotated = np.concatenate(
                [self.rotated, self._rotations([*map(chr, letters)])], axis=1
            )

    def ngrams(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct n-grams (empty if it has no letters). Separator runs collapse to a single gap."""
        lowercased = (
            f" {text.lower()} " if any(map(str.isalpha, text)) else " "
            for text in to_python_strings(texts)
        )
        code_points = [
            np.frombuffer(
                unicodedata.normalize("NFC", text).encode("utf-32-le"), np.uint32
            )
            for text in lowercased
        ]
        self._learn_symbols(np.concatenate(code_points))
        for symbols in map(self.symbol_of.take, code_points):
            symbols = symbols[
                np.append(True, (symbols[1:] | symbols[:-1]) != GAP_SYMBOL)
            ].astype(np.int64)
            count = max(0, len(symbols) - NGRAM_SIZE + 1)
            yield sorted_distinct(
                sum(
                    symbols[pos:][:count] << SYMBOL_BITS * pos
                    for pos in range(NGRAM_SIZE)
                )
            )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        bound = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for pos, vectors in enumerate(self.rotated):
            bound ^= vectors.take(
                (ngrams >> SYMBOL_BITS * pos) % 2**SYMBOL_BITS, axis=0
            )
        return np.unpackbits(bound, axis=1)

    def bundle(
        self, ngrams: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the n-gram vectors, optionally weighted by ``counts``."""
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(ngrams), BUNDLE_ROWS):
            rows = slice(start, start + BUNDLE_ROWS)
            bits = self._bind(ngrams[rows])
            if counts is None:
                negative_counts += bits.sum(axis=0, dtype=np.uint8)
            else:
                negative_counts += (
                    counts[rows].astype(np.float32) @ bits.astype(np.float32)
                ).astype(np.int64)
        return (len(ngrams) if counts is None else counts.sum()) - 2 * negative_counts


def _reverse_ngrams(ngrams: np.ndarray) -> np.ndarray:
    symbols = [
        (ngrams >> SYMBOL_BITS * pos) % 2**SYMBOL_BITS for pos in range(NGRAM_SIZE)
    ]
    return sum(
        symbol << SYMBOL_BITS * pos for pos, symbol in enumerate(reversed(symbols))
    )


def _blobs_to_matrix(blobs: pa.ChunkedArray) -> np.ndarray:
    values, lengths = decode_blobs(blobs, np.int64)
    return values.reshape(len(blobs), max(lengths, default=DIMENSIONS))


def _compute_partial_prototypes(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per language. Bundling is linear, so each n-gram is bound once per language and slice."""
    encoder = _Encoder(dimensions)
    sums = defaultdict(int)
    for batch in slice_batches(batches, "text"):
        by_language = defaultdict(list)
        for lang, ngrams in zip(
            to_python_strings(batch["lang"]), encoder.ngrams(batch["text"])
        ):
            if len(ngrams):
                by_language[lang].append(ngrams)
        for lang, ngram_arrays in by_language.items():
            ngrams, counts = np.unique(np.concatenate(ngram_arrays), return_counts=True)
            sums[lang] += np.stack(
                [
                    encoder.bundle(ngrams, counts),
                    encoder.bundle(_reverse_ngrams(ngrams), counts),
                ]
            )
    for lang, (prototype, mirror) in sums.items():
        yield pa.record_batch(
            {
                "lang": [lang],
                "prototype": [prototype.tobytes()],
                "mirror": [mirror.tobytes()],
            }
        )


def _sum_prototypes(parts: pa.Table) -> pa.Table:
    totals = {
        name: [_blobs_to_matrix(parts[name]).sum(axis=0).tobytes()]
        for name in ("prototype", "mirror")
    }
    return pa.table({"lang": parts["lang"][:1], **totals})


def is_known_language(dimensions: int = DIMENSIONS) -> Column:
    """Return whether a ``LanguageProfiles.identify`` row is more likely text in a trained language than anything else.

    Unknown scripts have zero score and random letters have zero margin, up to the noise of one and two random
    projections respectively. For real language, both grow with the trigram count. The threshold therefore rises
    smoothly with text length, from one a single word always passes to one that noise does not reach. A text without
    letters is always rejected.
    """
    expected = FULL_EVIDENCE * sqrt(
        col("n_trigrams") / (col("n_trigrams") + HALF_SATURATION_TRIGRAMS)
    )

    def passes_odds_test(col_name: str, variance: float) -> Column:
        return expected * (col(col_name) - expected / 2) / variance >= -math.log(
            LANGUAGE_PRIOR_ODDS
        )

    return (
        (col("n_trigrams") > 0)
        & passes_odds_test("score", 1 / dimensions)
        & passes_odds_test("margin", 2 / dimensions)
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels, with one row of ``prototypes`` and ``mirrors`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    mirrors: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, dimensions: int = DIMENSIONS
    ) -> "LanguageProfiles":
        """Fit on all ``(text, lang)`` rows with a non-null language and at least one letter. Rows are not deduplicated.

        The sums are integers, so the profiles do not depend on how the rows are partitioned.
        """
        if dimensions < 64 or dimensions % 8:
            raise ValueError(
                f"dimensions must be a multiple of 8 from 64 upwards, not {dimensions}"
            )
        rows = labelled.select("text", "lang").filter(isnotnull("lang"))
        partials = rows.mapInArrow(
            lambda batches: _compute_partial_prototypes(batches, dimensions),
            PROTOTYPES_SCHEMA,
        )
        salted = partials.withColumn("salt", pmod(xxhash64("prototype"), lit(1024)))
        partials = salted.groupBy("lang", "salt").applyInArrow(
            _sum_prototypes, PROTOTYPES_SCHEMA
        )
        return cls._of(
            with_small_arrow_batches(
                partials.groupBy("lang").applyInArrow(
                    _sum_prototypes, PROTOTYPES_SCHEMA
                )
            )
        )

    @classmethod
    def _of(cls, prototypes: DataFrame) -> "LanguageProfiles":
        table = prototypes.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(table) > MAX_LANGUAGES:
            raise ValueError(
                f"there are more than {MAX_LANGUAGES} different language labels"
            )
        return cls(
            tuple(table["lang"].to_pylist()),
            _blobs_to_matrix(table["prototype"]),
            _blobs_to_matrix(table["mirror"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles as a new Parquet table."""
        profiles = zip(self.languages, self.prototypes, self.mirrors)
        rows = [
            (lang, prototype.tobytes(), mirror.tobytes())
            for lang, prototype, mirror in profiles
        ]
        create_small_dataframe(spark, rows, PROTOTYPES_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        """Load profiles written by ``save``."""
        return cls._of(spark.read.schema(PROTOTYPES_SCHEMA).parquet(path))

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns with ``lang_pred``, the language most similar to its full ``text``.

        ``score`` is the cosine similarity with that language's prototype, clipped at 0. Ties go to the first language
        in sorted order. Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
        trained. ``margin`` is the prototype similarity minus the mirror similarity: about 0 for random letters, and 0
        for ``und``. ``n_trigrams`` is the distinct trigram count. Rows are classified independently, so null and
        duplicate ids pass through.
        """
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        dimensions = self.prototypes.shape[1]
        unit_prototypes, unit_mirrors = (
            rows / np.linalg.norm(rows, axis=1)[:, None]
            for rows in (self.prototypes, self.mirrors)
        )
        prediction_schema = StructType.fromDDL(
            "lang_pred string, score double, margin double, n_trigrams bigint"
        )
        keep = [name for name in keep if name not in prediction_schema.names]

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _Encoder(dimensions)
            for batch in slice_batches(batches, "text"):
                label_ids = np.full(len(batch), -1)
                score = np.zeros(len(batch))
                margin = np.zeros(len(batch))
                n_trigrams = np.zeros(len(batch), np.int64)
                for row, ngrams in enumerate(encoder.ngrams(batch["text"])):
                    n_trigrams[row] = len(ngrams)
                    if len(ngrams) and len(unit_prototypes):
                        vector = encoder.bundle(ngrams).astype(np.float64)
                        vector /= np.sqrt(vector @ vector)
                        cosines = unit_prototypes @ vector
                        label_ids[row], score[row] = cosines.argmax(), cosines.max()
                        margin[row] = score[row] - unit_mirrors[label_ids[row]] @ vector
                result = batch.select(keep).append_column(
                    "lang_pred", pa.array(labels[label_ids], pa.string())
                )
                result = result.append_column("score", pa.array(score.clip(0, 1)))
                yield result.append_column("margin", pa.array(margin)).append_column(
                    "n_trigrams", pa.array(n_trigrams)
                )

        schema = StructType([*docs.select(*keep).schema, *prediction_schema])
        return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
            predict_batches, schema
        )
