import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegraph.llm import jaccard_join, queries, shingles
from tastegraph.llm.jaccard_join import (
    cluster_near_duplicates,
    overlap_if_enough,
    find_similar_pairs,
    suffix_bound,
)
from tastegraph.llm.queries_sql import JACCARD_CLASSES
from tastegraph.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    reference_connected_components,
    make_random_text,
    sample,
    tokenize_on_whitespace,
    table,
    add_duplicate_and_null_ids,
)
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    collect_as_dict,
    collect_sorted_rows,
)


def reference_jaccard_join(
    docs: list[tuple], threshold_percent: int = 75, width: int = 5
) -> tuple[list[tuple], dict]:
    shingle_sets = {}
    for doc_id, text in sorted(docs):
        tokens = tokenize_on_whitespace(text)
        shingle_sets[doc_id] = {
            " ".join(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    similar_pairs = {}
    for (doc_a, set_a), (doc_b, set_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (
            100 * min(len(set_a), len(set_b))
            >= threshold_percent * max(len(set_a), len(set_b))
            > 0
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap):
                similar_pairs[doc_a, doc_b] = overlap / (
                    len(set_a) + len(set_b) - overlap
                )
    return [
        (node, len(shingle_sets[node]), component_id)
        for node, component_id in reference_connected_components(
            shingle_sets, similar_pairs
        ).items()
    ], similar_pairs


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = make_random_text(
            rng, rng.randrange(2), 50
        ).split()
    return " ".join(tokens)


def make_near_duplicate_docs() -> list[tuple]:
    """Generate documents through successive small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(7)
    texts = [
        make_random_text(rng, length) for length in (3, 8, 20, 40, 60, 60, 90, 150)
    ]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    long_text = make_random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f g",
        "A b\tc  d e f g h",
        long_text,
        apply_random_edits(rng, long_text, 500),
        *texts,
    ]
    return list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 20))
def test_suffix_filter_has_no_false_negatives(set_a, set_b, min_overlap):
    a = np.array(sorted(set_a))
    b = np.array(sorted(set_b))
    overlap = len(set_a & set_b)
    assert suffix_bound(a, b) >= overlap
    assert overlap_if_enough(a, b, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )


def test_matches_reference_on_sample_corpus(spark):
    expected, similar_pairs = reference_jaccard_join(
        sample("documents", "doc_id", "text")
    )
    assert min(similar_pairs.values()) < 1
    assert (
        collect_sorted_rows(queries.jaccard_classes(spark, get_data_dir("sf0.01")))
        == expected
        == run_corpus_sql(JACCARD_CLASSES)
    )


def test_handles_edit_chains_pairs_at_threshold_and_edge_case_rows(spark):
    expected, similar_pairs = reference_jaccard_join(make_near_duplicate_docs())
    assert 0.75 in similar_pairs.values()
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted_rows(
                cluster_near_duplicates(
                    table(spark, add_duplicate_and_null_ids(make_near_duplicate_docs()))
                )
            )
            == expected
        )


@pytest.mark.parametrize("percent, width", [(75, 5), (60, 2)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, percent, width):
    _, similar_pairs = reference_jaccard_join(
        make_near_duplicate_docs(), percent, width
    )
    join_result = find_similar_pairs(
        table(spark, make_near_duplicate_docs()), percent / 100, width
    )
    canonical_ids = set(
        collect_as_dict(join_result.members, "doc_id", "original").values()
    )
    expected = {
        pair: similarity
        for pair, similarity in similar_pairs.items()
        if canonical_ids.issuperset(pair)
    }
    assert (
        collect_as_dict(join_result.pairs, ["doc_a", "doc_b"], "similarity") == expected
    )
    assert Counter(
        collect_as_dict(join_result.link_counts(), "doc_id", "n_links")
    ) == Counter(itertools.chain(*similar_pairs))


def test_dense_cluster_needs_linear_number_of_verifications(spark, monkeypatch):
    rng = random.Random(8)
    original_verify = jaccard_join._verify
    verified_pairs = []

    def verify_spy(*args):
        verify_result = original_verify(*args)
        verified_pairs.extend(
            row[:2] for row in collect_sorted_rows(verify_result.frame)
        )
        return verify_result

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    base_text = make_random_text(rng, 150)
    docs_df = table(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(2000)],
    )
    assert set(
        collect_as_dict(
            cluster_near_duplicates(docs_df), "doc_id", "component_id"
        ).values()
    ) == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * 2000


def test_hash_collision_does_not_merge_single_shingle_documents(spark):
    docs = [(0, "w9151 w8647"), (1, "w12510 w7083")]
    assert (
        len(
            set(
                shingles.shingle_entries(pa.array([text for _, text in docs]), 5)
                >> shingles.HASH_SHIFT
            )
        )
        == 1
    )
    assert collect_sorted_rows(cluster_near_duplicates(table(spark, docs))) == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_shingle_counts_and_clusters_are_exact_with_five_bit_hash(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MULTIPLIER", 2**59)
    docs = [
        (doc_id, text)
        for doc_id, text in make_near_duplicate_docs()[:150]
        if len(text or "") < 1000
    ]
    assert (
        collect_sorted_rows(cluster_near_duplicates(table(spark, docs)))
        == reference_jaccard_join(docs)[0]
    )


def test_handles_empty_table(spark):
    assert collect_sorted_rows(cluster_near_duplicates(table(spark, []))) == []
