import hashlib
import random
from collections import defaultdict

import pytest

from tastegraph.llm import queries
from tastegraph.llm.decontamination import PositionalIndex, detect_contamination
from tastegraph.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    tokenize_alphanumeric,
    make_random_text,
    sample,
    table,
    add_duplicate_and_null_ids,
)
from tests.support import get_data_dir, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def build_ngram_index(items: list[tuple], width: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_alphanumeric(text)
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + width])].add(item_id)
    return ngram_index


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = build_ngram_index(items, 10)
    rows = []
    for doc_id, text in docs:
        tokens = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {*map(len, ngram_index)}:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        rows.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(rows)


def test_matches_reference_on_sample_corpus(spark):
    expected = [
        (
            *row,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            row[2] > 0,
        )
        for *row, ids in reference_contamination(
            sample("documents", "doc_id", "text"),
            sample("benchmark", "item_id", "text"),
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.benchmark_overlap(spark, get_data_dir("sf0.01")))
        == expected
        == run_corpus_sql(BENCHMARK_OVERLAP)
    )


def test_handles_frequent_tokens_short_items_and_edge_case_rows(spark):
    rng = random.Random(5)
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "w0 " * 30_000,
                *(make_random_text(rng, rng.randrange(40), 2) for _ in range(200)),
            ]
        )
    )
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "W0, " * 40,
                *(make_random_text(rng, rng.randrange(7, 16), 2) for _ in range(15)),
            ]
        )
    )
    items += [items[-1], (3, "w1 w1 w1 w1 w1 w1"), (None, "w0 w1 w0 w1 w0 w1")]
    result_df = detect_contamination(
        table(spark, add_duplicate_and_null_ids(docs)),
        table(spark, items, ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == reference_contamination(docs, items)


def test_saved_index_finds_phrase_and_proximity_matches_in_multiple_blocks(
    spark, tmp_path
):
    rng = random.Random(6)
    docs = [
        (doc_id, make_random_text(rng, rng.randrange(60), 6)) for doc_id in range(60)
    ]
    items = [
        (f"item-{i}", make_random_text(rng, rng.randrange(3, 8), 6)) for i in range(12)
    ]
    expected = set()
    for doc_id, text in docs:
        tokens = text.split()
        for ngram, item_ids in build_ngram_index(items, 4).items():
            for start in (pos for pos, token in enumerate(tokens) if token == ngram[0]):
                for end in range(start + len(ngram), start + len(ngram) + 3):
                    remaining_tokens = iter(tokens[start:end])
                    if all(token in remaining_tokens for token in ngram):
                        is_exact = end - start == len(ngram)
                        expected |= {
                            (doc_id, item_id, pos, is_exact)
                            for item_id in item_ids
                            for pos in range(start, end)
                        }
                        break
    PositionalIndex.build(table(spark, docs), f"{tmp_path}/index")
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    spans = collect_sorted_rows(
        index.search(
            table(spark, items, "item_id string, text string"),
            width=4,
            slop=2,
            block_bytes=150,
        )
    )
    actual = [
        (doc, item_id, pos, is_exact)
        for doc, item_id, start, end, is_exact in spans
        for pos in range(start, end)
    ]
    assert sorted(actual) == sorted(expected)
    assert {row[-1] for row in actual} == {True, False}


def test_handles_empty_tables_and_rejects_incomplete_index(spark, tmp_path):
    assert (
        collect_sorted_rows(
            detect_contamination(
                table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert collect_sorted_rows(
        detect_contamination(table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA))
    ) == [(1, 2, 0, [])]
    with pytest.raises(FileNotFoundError):
        PositionalIndex.load(spark, str(tmp_path))
