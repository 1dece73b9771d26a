import base64
import itertools
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, inline

from tastegraph.llm import queries
from tastegraph.llm.token_counts import (
    SECTION_TYPE,
    SPLIT_PATTERN,
    count_field_tokens,
    count_section_tokens,
    lead_and_body_sections,
)
from tastegraph.llm.token_ids import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, sample, table
from tests.support import get_data_dir, collect_sorted_rows

DOCS_WITH_FIELDS_SCHEMA = f"doc_id bigint, text string, fields array<{SECTION_TYPE}>"


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_path(queries.TOKEN_COUNT_VOCABULARY)


@pytest.fixture(scope="module")
def encoding(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_section_counts_sum_to_document_totals_on_sample_corpus(spark, encoding):
    expected = {
        doc_id: len(encoding.encode_ordinary(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    }
    rows = collect_sorted_rows(queries.section_tokens(spark, get_data_dir("sf0.01")))
    totals = Counter()
    for doc_id, *_, n_tokens, _, doc_tokens in rows:
        totals[doc_id] += n_tokens
        assert doc_tokens == expected[doc_id]
    assert totals == expected
    assert any(n_crossing for *_, n_crossing, _ in rows)


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_token_assignment_follows_rule_for_all_section_bounds(
    spark, encoding, rank_file, rule
):
    texts = ["Unbelievable  words,\n\nhere", "é😀東京 <|endoftext|>"]
    docs, expected = [], []
    for doc_id, text in enumerate(texts):
        char_offsets = iter(
            offset for offset, character in enumerate(text) for _ in character.encode()
        )
        token_bytes = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
        token_offsets = [
            sorted(set(itertools.islice(char_offsets, len(token))))
            for token in token_bytes
        ]
        bounds = list(itertools.combinations_with_replacement(range(len(text) + 1), 2))
        docs.append(
            (
                doc_id,
                text,
                [{"name": "f", "start": start, "end": end} for start, end in bounds],
            )
        )
        for section_index, (start, end) in enumerate(bounds):
            in_section = [
                [start <= offset < end for offset in offsets]
                for offsets in token_offsets
            ]
            n_assigned = sum(
                mask[{"first": 0, "middle": (len(mask) - 1) // 2, "last": -1}[rule]]
                for mask in in_section
            )
            n_crossing = sum(any(mask) and not all(mask) for mask in in_section)
            expected.append(
                (
                    doc_id,
                    section_index,
                    "f",
                    start,
                    end,
                    n_assigned,
                    n_crossing,
                    len(token_offsets),
                )
            )
    assert (
        collect_sorted_rows(
            count_section_tokens(
                table(spark, docs, DOCS_WITH_FIELDS_SCHEMA),
                col("fields"),
                rank_file,
                rule,
            )
        )
        == expected
    )


@pytest.mark.parametrize("rule, counts", [("first", [3, 1]), ("last", [2, 2])])
def test_token_containing_separator_is_assigned_to_one_field(
    spark, rank_file, rule, counts
):
    records = table(
        spark,
        [(1, "red fox", "blue sky"), (2, None, None)],
        "doc_id bigint, title string, text string",
    )
    actual = count_field_tokens(records, ["title", "text"], rank_file, " ", rule)
    assert collect_sorted_rows(
        actual.select("doc_id", "section", "name", "start", "end", "n_tokens")
    ) == [
        (1, 0, "title", 0, 8, counts[0]),
        (1, 1, "text", 8, 16, counts[1]),
        (2, 0, "title", 0, 1, 1),
        (2, 1, "text", 1, 1, 0),
    ]


def test_counts_tokens_in_edge_case_and_very_long_texts(spark, encoding, rank_file):
    texts = [*EDGE_CASE_TEXTS, "It's 42  o'clock.\n\n Déjà vu? \x1c\x1c\x1c " * 20_000]
    expected = [len(encoding.encode_ordinary(text or "")) for text in texts]
    docs = table(spark, list(enumerate([*texts, " " * 1_100_000 + "a"])))
    totals = (
        count_section_tokens(docs, lead_and_body_sections(), rank_file)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert collect_sorted_rows(totals) == list(enumerate([*expected, 1_100_000]))


def test_handles_malformed_sections_null_and_duplicate_ids_and_empty_input(
    spark, rank_file
):
    malformed_sections = [
        None,
        {"name": "wide", "start": -4, "end": 99},
        {"name": "reversed", "start": 2, "end": 1},
    ]
    docs = table(
        spark,
        [(None, "a b", malformed_sections), (1, "a", None), (1, "a", [])],
        DOCS_WITH_FIELDS_SCHEMA,
    )
    assert collect_sorted_rows(
        count_section_tokens(docs, col("fields"), rank_file)
    ) == [
        (None, 0, None, 0, 3, 2, 0, 2),
        (None, 1, "wide", 0, 3, 2, 0, 2),
        (None, 2, "reversed", 2, 2, 0, 0, 2),
        *[(1, 0, None, 0, 1, 1, 0, 1)] * 2,
    ]
    assert (
        collect_sorted_rows(
            count_section_tokens(table(spark, []), lead_and_body_sections(), rank_file)
        )
        == []
    )


def test_lead_and_body_bounds_match_reference_scan(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "One.  Two! x\nThree. ",
        "No end\nhere. x",
        "3.14 is it?",
        "\n. a",
        "😀? b",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        line = "".join(text.partition("\n")[:2])
        sentence_end = next(
            (i + 1 for i in range(len(line)) if line[i : i + 2] in (". ", "! ", "? ")),
            len(line),
        )
        opening_end = len(line) - len(line[sentence_end:].lstrip(" "))
        sections = (
            ("body", len(line), None),
            ("lead", opening_end, len(line)),
            ("opening", 0, opening_end),
        )
        expected += [(doc_id, *section) for section in sections]
    assert (
        collect_sorted_rows(
            table(spark, list(enumerate(texts))).select(
                "doc_id", inline(lead_and_body_sections())
            )
        )
        == expected
    )
