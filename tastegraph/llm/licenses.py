"""Licence detection using a generalised suffix automaton over tokenised licence templates (Blumer et al., 1987).

For each word of a text, the automaton finds the longest substring of any template that ends at that word. Sufficiently
long matches that appear in order in both the text and a template are chained into a span, so a notice is still detected
when a name is filled in or a few words are changed. Both inserted and missing words reduce the span's coverage.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import bisect
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    regexp_extract,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tastegraph.llm.arrays import (
    ALPHANUMERIC_TABLE,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from tastegraph.llm.license_templates import TEMPLATES, Template

ROOT_STATE = 0
SPANS_SCHEMA = (
    "array<struct<template int, label string, first_word bigint, end_word bigint,"
    " template_first int, template_end int, covered int, coverage double, is_best boolean>>"
)


class Match(NamedTuple):
    """A maximal exact match of ``length`` words, ending at ``end`` in a text and ``template_end`` in a template."""

    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """Accepts every substring of the input sequences. States group substrings by their end positions (``places``)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.sequences = sequences
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT_STATE
            for word in sequence:
                state = self._extend(state, word)
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT_STATE:
                    self.places[state].append((seq_idx, end))
                    state = self.link[state]

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word], state = clone, self.link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._new_state({}, ROOT_STATE, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word], state = new_state, self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def matching_statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest accepted substring ending at each word."""
        state, length = ROOT_STATE, 0
        for word in words:
            while state != ROOT_STATE and word not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, words: Sequence[int], min_length: int
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(sequence index, match)`` for each maximal match of at least ``min_length`` words, ordered by end."""
        for end, (state, length) in enumerate(self.matching_statistics(words), 1):
            lengths: dict[tuple[int, int], int] = {}
            while length >= min_length:
                lengths = dict.fromkeys(self.places[state], length) | lengths
                state = self.link[state]
                length = self.longest[state]
            for (seq_idx, seq_end), length in lengths.items():
                if end == len(words) or self.sequences[seq_idx][
                    seq_end : seq_end + 1
                ] != [words[end]]:
                    yield seq_idx, Match(end, seq_end, length)


def find_match_chains(
    matches: Sequence[Match], template_length: int, max_gap: int
) -> Iterator[tuple[Match, Match, int]]:
    """Yield ``(first match, last match, words covered)`` for the best chain from each match with no predecessor.

    A predecessor must end before the match does and at most ``max_gap`` words before it starts, in both the text and
    the template.
    """
    covered = [match.length for match in matches]
    chain_start = list(range(len(matches)))
    for i, match in enumerate(matches):
        # Chaining cannot improve a match that already covers the whole template.
        for j in range(i - 1, -1, -1) if match.length < template_length else ():
            deltas = (
                match.end - matches[j].end,
                match.template_end - matches[j].template_end,
            )
            if deltas[0] > match.length + max_gap:
                break
            total = covered[j] + min(match.length, *deltas)
            if (
                min(deltas) > 0
                and deltas[1] <= match.length + max_gap
                and total > covered[i]
            ):
                covered[i], chain_start[i] = total, chain_start[j]
    best_ends = {
        chain_start[last]: last
        for last in sorted(reversed(range(len(matches))), key=covered.__getitem__)
    }
    return (
        (matches[first], matches[last], covered[last])
        for first, last in best_ends.items()
    )


def _covers_key_passage(
    matches: Sequence[Match], first: Match, last: Match, key: range
) -> bool:
    """Return whether a single match from ``first`` to ``last`` covers all template word positions in ``key``."""
    in_range = matches[
        bisect.bisect_left(matches, (first.end,)) : bisect.bisect_left(
            matches, (last.end + 1,)
        )
    ]
    return any(
        match.template_end - match.length <= key.start
        and key.stop <= match.template_end
        for match in in_range
    )


def _score_span(span: dict) -> tuple[int, float]:
    n_inserted = span["end_word"] - span["first_word"] - span["covered"]
    return span["covered"] - n_inserted, span["coverage"]


def _mark_best_spans(spans: list[dict]) -> list[dict]:
    """Sort spans in place and clear ``is_best`` on those mostly overlapped by a higher-scoring span.

    Spans overlap because licences quote each other.
    """
    spans.sort(key=lambda span: (span["first_word"], span["template"]))
    active_spans: list[dict] = []
    for span in spans:
        active_spans = [
            other for other in active_spans if other["end_word"] > span["first_word"]
        ]
        for other in active_spans:
            worse_span = min(span, other, key=_score_span)
            overlap = min(span["end_word"], other["end_word"]) - span["first_word"]
            worse_span["is_best"] &= (
                2 * overlap <= worse_span["end_word"] - worse_span["first_word"]
            )
        active_spans.append(span)
    return spans


def _find_key_positions(template: Template) -> list[range]:
    """Return the word range of each key passage in the template text."""
    words, *keys = (
        text.encode().translate(ALPHANUMERIC_TABLE).split()
        for text in (template.text, *template.keys)
    )
    starts = [
        next((i for i in range(len(words)) if words[i : i + len(key)] == key), None)
        for key in keys
    ]
    if None in starts:
        raise ValueError(
            f"a key of the template for {template.label} is not part of its text"
        )
    return [range(start, start + len(key)) for start, key in zip(starts, keys)]


class _Scanner:
    """Matches texts against a suffix automaton built from the templates' dictionary-encoded words."""

    def __init__(self, templates: Sequence[Template], min_match: int, max_gap: int):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC_TABLE,
        )
        if min_match < 1 or not templates or words.counts.min() < min_match:
            raise ValueError(
                "min_match must be at least 1, and there must be templates, each with so many words"
            )
        self.templates = templates
        self.min_match = min_match
        self.max_gap = max_gap
        self.vocabulary = words.vocabulary
        bounds = itertools.pairwise(lengths_to_offsets(words.counts))
        self.automaton = SuffixAutomaton(
            [words.codes[start:stop].tolist() for start, stop in bounds]
        )
        self.keys = [*map(_find_key_positions, templates)]

    def _matches(
        self, codes: np.ndarray, doc_starts: np.ndarray
    ) -> dict[tuple[int, int], list[Match]]:
        """Return matches grouped by ``(document index, template index)``.

        An out-of-vocabulary word resets the automaton, so runs shorter than ``min_match`` can be skipped.
        """
        resets = np.flatnonzero(codes < 0)
        runs = np.flatnonzero(np.diff(resets) > self.min_match)
        starts, stops = resets[runs] + 1, resets[runs + 1]
        docs = doc_starts.searchsorted(starts, "right") - 1
        matches = defaultdict(list)
        for doc_idx, start, stop, offset in np.stack(
            [docs, starts, stops, starts - doc_starts[docs]], axis=1
        ).tolist():
            for template_idx, match in self.automaton.maximal_matches(
                codes[start:stop].tolist(), self.min_match
            ):
                matches[doc_idx, template_idx].append(
                    match._replace(end=offset + match.end)
                )
        return matches

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], np.ndarray]:
        """Return the word count, matched spans and maximum coverage for each text."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        delimited_codes = np.insert(codes, lengths_to_offsets(words.counts), -1)
        spans = [[] for _ in texts]
        scores = np.zeros(len(texts))
        for (doc_idx, template_idx), matches in self._matches(
            delimited_codes, lengths_to_offsets(words.counts + 1) + 1
        ).items():
            template = self.templates[template_idx]
            template_length = len(self.automaton.sequences[template_idx])
            for first, last, covered in find_match_chains(
                matches, template_length, self.max_gap
            ):
                coverage = covered / (
                    template_length + last.end - (first.end - first.length) - covered
                )
                scores[doc_idx] = max(scores[doc_idx], coverage)
                has_keys = all(
                    _covers_key_passage(matches, first, last, key)
                    for key in self.keys[template_idx]
                )
                if has_keys and coverage >= template.min_coverage:
                    span = {
                        "template": template_idx,
                        "label": template.label,
                        "covered": covered,
                        "coverage": coverage,
                    }
                    span |= {
                        "first_word": first.end - first.length,
                        "end_word": last.end,
                        "is_best": True,
                    }
                    span |= {
                        "template_first": first.template_end - first.length,
                        "template_end": last.template_end,
                    }
                    spans[doc_idx].append(span)
        return words.counts, [*map(_mark_best_spans, spans)], scores


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, score, labels)`` for each ``(doc_id, text)`` row, without a shuffle.

    Matches of at least ``min_match`` words are chained, and ``spans`` lists the chains that meet their template's
    coverage requirements. Each span has the template index and label, the word ranges in the text and template
    (zero-based, end-exclusive) and the number of words ``covered``. ``coverage`` is ``covered`` divided by the sum of
    the template length and the number of inserted words. Among overlapping spans, ``is_best`` marks the highest-scoring
    one, with ties going to the first. ``labels`` holds the sorted distinct labels of the best spans, omitting a family
    such as ``lgpl`` when its version is known. ``score`` is the maximum coverage of any template, even if it is below
    the threshold.

    Null text has zero words. Rows are scanned independently, so null and duplicate ids are preserved.
    """
    scanner = _Scanner(templates, min_match, max_gap)
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            n_words, spans, scores = scanner.scan(batch["text"])
            columns = [batch["doc_id"], n_words, pa.array(spans, spans_type), scores]
            yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "score"])

    inputs = docs.select(col("doc_id").cast("bigint"), "text")
    scanned = inputs.mapInArrow(
        scan_batches,
        f"doc_id bigint, n_words bigint, spans {SPANS_SCHEMA}, score double",
    )
    labels = F.filter("spans", lambda span: span.is_best).label
    families = transform(
        labels, lambda label: regexp_extract(label, r"^(.+)-[0-9.]+$", 1)
    )
    return scanned.withColumn("labels", sort_array(array_except(labels, families)))
