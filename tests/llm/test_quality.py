"""Tests for quality ranking. The low-quality texts and all preference pairs are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tastegraph.llm import quality, queries
from tastegraph.llm.quality import (
    QualityRanker,
    find_best_drop_share,
    apply_quality_threshold,
    preferences_from_labels,
)
from tastegraph.llm.text_features import (
    CHARACTER_CLASSES,
    NUM_FEATURES,
    NGRAM_SIZES,
    SKETCH_SIZE,
    extract_text_features,
)
from tastegraph.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    make_random_text,
    sample,
    table,
    add_duplicate_and_null_ids,
)
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    collect_as_dict,
    collect_sorted_rows,
)

LABELS = "doc_id bigint, quality int"
PAIRS = "winner bigint, loser bigint"
RANKED = "doc_id bigint, strength double"


def make_noisy_text(rng: random.Random, noise_rate: float) -> str:
    return " ".join(
        "BUY!!" if rng.random() < noise_rate else word
        for word in make_random_text(rng, 150).split()
    )


def test_predicts_held_out_labels(spark):
    true_labels = dict(sample("labels", "doc_id", "quality"))
    rows = collect_sorted_rows(queries.quality_scores(spark, get_data_dir("sf0.01")))
    ids = sorted(doc_id for (doc_id,) in sample("documents", "doc_id"))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted, _ in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng, scores = random.Random(1), []
    docs = [(doc_id, make_noisy_text(rng, 0.5 * (doc_id % 2))) for doc_id in range(40)]
    for flip in (0, 1):
        labels = [
            (
                doc_id,
                (1 - doc_id % 2) ^ (flip and zlib.crc32(str(doc_id).encode()) % 4 == 2),
            )
            for doc_id in range(40)
        ]
        table(spark, docs).write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        table(spark, labels, LABELS).write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        scores.append(
            collect_as_dict(
                queries.quality_scores(spark, f"{tmp_path}/{flip}"), "doc_id", "score"
            )
        )
    assert scores[0] == pytest.approx(scores[1])


def test_features_match_reference_counts_and_are_independent_of_batching():
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a b a b\nLine.\nLine.",
        *(make_random_text(rng, size, 6) for size in range(14)),
    ]
    features, has_words = extract_text_features(pa.array(texts))
    for text, row, has_word in zip(texts, features, has_words):
        np.testing.assert_array_equal(
            row, extract_text_features(pa.array([text], pa.string()))[0][0]
        )
        words, n_bytes = tokenize_alphanumeric(text), len((text or "").encode()) or 1
        char_ratios = [
            sum(map((text or "").count, char_class)) / n_bytes
            for char_class in CHARACTER_CLASSES
        ]
        ngram_lists = [
            list(zip(*(words[offset:] for offset in range(length))))
            for length in NGRAM_SIZES
        ]
        duplicate_ratios = [
            (len(ngrams) - len(set(ngrams))) / (len(ngrams) or 1)
            for ngrams in ngram_lists
        ]
        assert has_word == bool(words) and row[
            : len(char_ratios)
        ] ** 2 == pytest.approx(char_ratios)
        assert row[:-SKETCH_SIZE][-len(duplicate_ratios) :] == pytest.approx(
            duplicate_ratios
        )


def test_fit_minimizes_loss_and_recovers_quality_ranking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-9)
    rng = random.Random(3)
    texts = [make_noisy_text(rng, doc_id / 120) for doc_id in range(60)]
    sampled_pairs = (rng.sample(range(60), 2) for _ in range(600))
    pairs = [
        (a, b) if rng.random() < 1 / (1 + np.exp((a - b) / 8)) else (b, a)
        for a, b in sampled_pairs
    ]
    invalid_pairs = [(None, 1), (2, 2), (3, 999), (60, 4)]
    docs = table(spark, add_duplicate_and_null_ids(list(enumerate([*texts, None]))))
    with settings(spark, LARGE_SCALE_CONF):
        QualityRanker.fit(docs, table(spark, pairs + invalid_pairs, PAIRS), 0.003).save(
            spark, f"{tmp_path}/model"
        )
    ranker = QualityRanker.load(spark, f"{tmp_path}/model")

    features = extract_text_features(pa.array(texts))[0]
    differences = np.array([features[a] - features[b] for a, b in pairs])
    weights = np.zeros(NUM_FEATURES)
    for _ in range(3000):
        weights += 2 * (
            1 / (1 + np.exp(differences @ weights)) @ differences / len(pairs)
            - 0.003 * weights
        )
    np.testing.assert_allclose(ranker.weights, weights, atol=1e-4)
    strengths = collect_as_dict(
        ranker.rank(table(spark, list(enumerate(texts)))), "doc_id", "strength"
    )
    assert (
        np.corrcoef([strengths[doc_id] for doc_id in range(60)], range(60))[0, 1] < -0.9
    )


@pytest.mark.parametrize("good, bad", [(50, 7), (3, 40), (5, 5), (4, 0), (0, 0)])
def test_preference_pairs_cover_every_label_and_scale_linearly(spark, good, bad):
    labels = [(doc_id, int(doc_id < good)) for doc_id in range(good + bad)]
    pairs = collect_sorted_rows(
        preferences_from_labels(
            table(spark, [*labels, *labels[:2], (None, 0), (99, None)], LABELS), 2
        )
    )
    assert len(set(pairs)) == len(pairs) == (2 * max(good, bad) if bad else 0)
    assert not pairs or [*map(set, zip(*pairs))] == [
        set(range(good)),
        set(range(good, good + bad)),
    ]


@pytest.mark.parametrize(
    "share, dropped", [(0, 0), (0.2, 2), (0.35, 2), (0.5, 5), (0.9, 9), (1, 10)]
)
def test_threshold_drops_lowest_ranked_fraction_without_splitting_ties(
    spark, share, dropped
):
    ranked = table(
        spark,
        list(enumerate([-9.0, -1.0, 0.0, 0.0, 0.0, 0.002, 1.0, 2.0, 3.0, 64.0])),
        RANKED,
    )
    assert collect_as_dict(
        apply_quality_threshold(ranked, share), "doc_id", "is_kept"
    ) == {doc_id: doc_id >= dropped for doc_id in range(10)}


def test_best_drop_share_maximizes_margin_between_classes(spark):
    ranked = table(
        spark, list(enumerate([-64.0, -9.0, -8.0, -7.0, 1.0, 2.0, 3.0, 4.0])), RANKED
    )
    assert find_best_drop_share(ranked, table(spark, [(1, 0), (6, 1)], LABELS)) == 0.5
    assert find_best_drop_share(ranked, table(spark, [], LABELS)) == 0


def test_handles_edge_case_texts_no_pairs_and_empty_input(spark):
    docs = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            *[(7, "long text " * 300_000)] * 2,
        ],
    )
    ranker = QualityRanker.fit(docs, table(spark, [], PAIRS))
    actual = collect_sorted_rows(apply_quality_threshold(ranker.rank(docs), 0))
    assert [is_kept for *_, is_kept in actual] == [True, *[False] * 4, *[True] * 5]
    assert (
        collect_sorted_rows(apply_quality_threshold(ranker.rank(table(spark, [])), 0.5))
        == []
    )


def test_pairs_follow_global_hash_order_despite_range_partitioned_numbering(spark):
    labels = table(
        spark, [(doc_id, int(doc_id % 9 > 0)) for doc_id in range(3000)], LABELS
    )
    hashes = collect_as_dict(
        labels.selectExpr("doc_id", "xxhash64(5, doc_id) AS draw"), "doc_id", "draw"
    )
    positives, negatives = (
        [
            doc_id
            for doc_id in sorted(hashes, key=hashes.get)
            if (doc_id % 9 > 0) == label
        ]
        for label in (True, False)
    )
    with settings(spark, LARGE_SCALE_CONF):
        pairs = collect_sorted_rows(
            preferences_from_labels(labels.repartition(7), seed=5)
        )
    assert pairs == sorted(
        (winner, negatives[position % len(negatives)])
        for position, winner in enumerate(positives, 1)
    )
