"""Token counts per field or section, computed by encoding each full document once.

Tokens can span section boundaries, so encoding sections separately would give different tokens than a model sees.
Instead, the full text is encoded, each token is mapped back to its character span, and the spans are joined to the
sections. Both are sorted and belong to the same row, so the interval join is a binary search and needs no shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from tastegraph.llm.arrays import lengths_to_offsets, slice_batches, to_python_strings

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule maps a token's first and last character offsets to the offset that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

# tiktoken's regex engine fails on a run of a million characters.
MAX_MATCH_LENGTH = 500_000

TEXT_BYTES_PER_BATCH = 2**20

SECTION_TYPE = "struct<name string, start bigint, end bigint>"
COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint,"
    " n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


class _OffsetEncoder:
    """Byte-level BPE encoder that derives offsets from token lengths, since the tokens concatenate to the text."""

    def __init__(self, rank_data: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_data.splitlines())
        }
        self.ranks, self.pattern = ranks, pattern
        self.encoding = tiktoken.Encoding(
            "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= MAX_MATCH_LENGTH:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        matches = regex.finditer(self.pattern, text)
        return np.fromiter(
            (
                token
                for match in matches
                for token in encoding.encode_ordinary(match[0])
            ),
            np.uint32,
        )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's first and last character offsets in the concatenated texts, and the token count per text.

        A multi-byte character may be split across several tokens.
        """
        token_ids = [self._encode(text) for text in texts]
        byte_offsets = lengths_to_offsets(self.token_bytes[np.concatenate(token_ids)])
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) >> 6 != 0b10
        byte_to_char = np.cumsum(is_char_start) - 1
        return (
            byte_to_char[byte_offsets[:-1]],
            byte_to_char[byte_offsets[1:] - 1],
            np.array([*map(len, token_ids)]),
        )


def _attribute_tokens(
    batch: pa.RecordBatch, encoder: _OffsetEncoder, rule: str
) -> pa.RecordBatch:
    texts = to_python_strings(batch["text"])
    first, last, doc_tokens = encoder.spans(texts)
    lengths = np.array([*map(len, texts)])
    section_counts = pc.list_value_length(batch["sections"]).to_numpy()
    sections = batch["sections"].flatten()
    doc_idx = np.repeat(np.arange(len(batch)), section_counts)
    name, start, end = sections.flatten()
    start = start.fill_null(0).to_numpy().clip(0, lengths[doc_idx])
    end = end.fill_null(lengths.max()).to_numpy().clip(start, lengths[doc_idx])

    low, high = (lengths_to_offsets(lengths)[doc_idx] + bound for bound in (start, end))
    anchor_offsets = ATTRIBUTION_RULES[rule](first, last)
    num_overlapping = np.where(
        high > low, first.searchsorted(high) - last.searchsorted(low), 0
    )
    num_contained = np.maximum(last.searchsorted(high) - first.searchsorted(low), 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": (
                np.arange(len(doc_idx)) - lengths_to_offsets(section_counts)[doc_idx]
            ).astype(np.int32),
            "name": name,
            "start": start,
            "end": end,
            "n_tokens": anchor_offsets.searchsorted(high)
            - anchor_offsets.searchsorted(low),
            "n_crossing": num_overlapping - num_contained,
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def lead_and_body_sections() -> Column:
    """Return sections for prose: the first sentence with trailing spaces, the rest of that line, and the remainder."""
    sentence_end = length(regexp_extract("text", r"\A[^\n]*?(?:[.!?] +|\n|\z)", 0))
    line_end = length(regexp_extract("text", r"\A[^\n]*\n?", 0))
    sections = (
        ("opening", lit(0), sentence_end),
        ("lead", sentence_end, line_end),
        ("body", line_end, lit(None)),
    )
    return array(
        *(
            struct(lit(name), start, end).cast(SECTION_TYPE)
            for name, start, end in sections
        )
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rank_file: str,
    rule: str = "first",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return ``(doc_id, section, name, start, end, n_tokens, n_crossing, doc_tokens)`` for each section of each text.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point offsets, and
    ``rank_file`` is a tiktoken vocabulary. A token that crosses a boundary is attributed to the section containing its
    ``first``, ``middle`` or ``last`` character, according to ``rule``. Counts for sections that partition a text
    therefore sum to ``doc_tokens`` under every rule. Sections may also overlap or leave gaps. ``n_crossing`` counts
    the tokens that only partially overlap a section.

    Bounds are clipped to the text, and null bounds default to its start and end. Null texts are treated as empty, and
    a row without sections gets one unnamed section. Rows are independent, so null and duplicate ids pass through.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    rank_data = Path(rank_file).read_bytes()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            encoder = encoder or _OffsetEncoder(rank_data, pattern)
            yield _attribute_tokens(batch, encoder, rule)

    input_df = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        sections.cast(f"array<{SECTION_TYPE}>").alias("sections"),
    )
    sections_or_default = when(size("sections") > 0, col("sections")).otherwise(
        array(lit(None).cast(SECTION_TYPE))
    )
    return input_df.withColumn("sections", sections_or_default).mapInArrow(
        count_partition_tokens, COUNTS_SCHEMA
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    rank_file: str,
    separator: str = "\n",
    rule: str = "first",
) -> DataFrame:
    """Run ``count_section_tokens`` on the ``fields`` of each record, concatenated with ``separator``.

    Each field becomes a section of the same name and includes its trailing separator, so a record's counts sum to
    its ``doc_tokens``. Null fields are treated as empty.
    """
    if not fields:
        raise ValueError("a record needs at least one field")
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value) + len(separator)
        sections.append(struct(lit(name), start, end).cast(SECTION_TYPE))
        start = end
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return count_section_tokens(docs, col("fields"), rank_file, rule)
