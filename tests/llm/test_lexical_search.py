import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tastegraph.llm import lexical_search, queries
from tastegraph.llm.arrays import lengths_to_offsets
from tastegraph.llm.fp_tree import NO_DOC_ID, FpTree, QueryItems, TopKResults
from tastegraph.llm.lexical_search import search_documents
from tastegraph.llm.queries_sql import BM25_TOP_MATCHES
from tastegraph.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    tokenize_alphanumeric,
    make_random_text,
    sample,
    table,
    add_duplicate_and_null_ids,
)
from tests.support import LARGE_SCALE_CONF, get_data_dir, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_tf_weight(term_freq: int, length_norm: int) -> int:
    return 10**9 * term_freq // (1000 * term_freq + 12 * length_norm)


def reference_top_k(docs: list[tuple], items: list[tuple], k: int = 20) -> list[tuple]:
    tf_by_doc = {
        doc_id: Counter(tokenize_alphanumeric(text))
        for doc_id, text in docs
        if tokenize_alphanumeric(text)
    }
    total_tokens = sum(map(Counter.total, tf_by_doc.values()))
    doc_freqs = Counter(term for tf in tf_by_doc.values() for term in tf)
    length_norms = {
        doc_id: 75 + 25 * tf.total() * len(tf_by_doc) // total_tokens
        for doc_id, tf in tf_by_doc.items()
    }
    results = []
    for item_id, text in items:
        weights = Counter()
        for term in tokenize_alphanumeric(text):
            weights[term] += math.floor(
                1000 * math.log((2 * len(tf_by_doc) + 2) / (2 * doc_freqs[term] + 1))
            )
        scores = {
            doc_id: sum(
                weights[term] * compute_tf_weight(tf[term], length_norms[doc_id])
                for term in weights.keys() & tf.keys()
            )
            for doc_id, tf in tf_by_doc.items()
        }
        top_k = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[
            :k
        ]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def flat(vectors: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, values = np.array(
        [entry for vector in vectors for entry in sorted(vector.items())]
    ).T
    return np.array([*map(len, vectors)]), terms, values


def search_fp_tree(
    vectors: list[dict], length_norms: list[int], items: list[dict], k: int
) -> tuple[FpTree, list[tuple], int]:
    tree, (sizes, terms, weights) = FpTree(
        np.arange(len(vectors)), np.array(length_norms), *flat(vectors)
    ), flat(items)
    top_k = TopKResults(
        k, np.zeros(len(items), np.int64), np.full(len(items), NO_DOC_ID)
    )
    num_scored = tree.search(
        QueryItems(lengths_to_offsets(sizes), terms, weights), top_k
    )
    return tree, list(zip(top_k.item, -top_k.score, top_k.doc_id)), num_scored


sparse_vector_strategy = st.dictionaries(
    st.integers(0, 6), st.sampled_from([1, 2, 3, 70_000]), min_size=1
)


@trials(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(sparse_vector_strategy, st.sampled_from([75, 100, 900])), min_size=1
    ),
    st.lists(sparse_vector_strategy, min_size=1),
)
def test_pruning_preserves_top_k_results(docs, items):
    expected = []
    for item_index, item in enumerate(items):
        scores = [
            sum(
                weight * compute_tf_weight(tf.get(term, 0), length_norm)
                for term, weight in item.items()
            )
            for tf, length_norm in docs
        ]
        expected += sorted(
            (item_index, -score, doc_id) for doc_id, score in enumerate(scores) if score
        )[:2]
    assert search_fp_tree(*zip(*docs), items, 2)[1] == expected


def test_fp_tree_shares_prefixes_and_search_prunes_most_nodes():
    rng = random.Random(1)
    vectors = [
        Counter(int(2000 ** rng.random()) for _ in range(30)) for _ in range(3000)
    ]
    items = [dict.fromkeys(vector, 1000) for vector in vectors[:200]]
    tree, results, num_scored = search_fp_tree(vectors, [100] * 3000, items, 1)
    assert [doc_id for _, _, doc_id in results] == list(range(200))
    assert tree.size < 2 * 3000 and num_scored < 0.25 * 200 * tree.size


def test_matches_reference_on_sample_corpus(spark):
    expected = reference_top_k(
        sample("documents", "doc_id", "text"), sample("benchmark", "item_id", "text")
    )
    assert (
        collect_sorted_rows(queries.lexical_search(spark, get_data_dir("sf0.01")))
        == expected
        == run_corpus_sql(BM25_TOP_MATCHES)
    )


def test_handles_ties_edge_case_rows_and_long_texts_across_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "FIRST_WAVE_DOCS", 5)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 20)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *["w1 w2 same"] * 150,
        make_random_text(rng, 200_000),
        *(make_random_text(rng, n % 40, 60) for n in range(300)),
    ]
    docs = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    query_texts = [
        *EDGE_CASE_TEXTS,
        "unheard",
        make_random_text(rng, 30_000),
        *(make_random_text(rng, 9, 60) for _ in range(9)),
        "SAME_w1",
    ]
    items = list(enumerate(query_texts))
    with settings(spark, LARGE_SCALE_CONF):
        result_df = search_documents(
            table(spark, add_duplicate_and_null_ids(docs)),
            table(spark, add_duplicate_and_null_ids(items), ITEMS_SCHEMA),
            7,
            200_000,
        )
    assert collect_sorted_rows(result_df) == reference_top_k(docs, items, 7)


@pytest.mark.parametrize(
    "docs, items", [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", None)])]
)
def test_empty_or_null_input_returns_empty_result_with_expected_schema(
    spark, docs, items
):
    result_df = search_documents(
        table(spark, docs), table(spark, items, "item_id string, text string")
    )
    assert result_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == []
