import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tastegraph.llm import queries
from tastegraph.llm.language import LanguageProfiles, _Encoder
from tests.llm.corpus import sample, table
from tests.support import get_data_dir, collect_as_dict, collect_sorted_rows

LABELLED_TEXTS = [
    (
        "the quick brown fox jumps over the lazy dog and then they went home with their things",
        "en",
    ),
    (
        "der schnelle braune Fuchs springt über den faulen Hund und dann gehen sie nach Hause",
        "de",
    ),
    ("быстрая рыжая лиса прыгает через ленивую собаку и потом идёт домой", "ru"),
    ("no label here", None),
    (None, "xx"),
    ("1234 ...", "yy"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.fit(
        table(spark, LABELLED_TEXTS, "text string, lang string")
    )


def test_identifies_language_of_held_out_documents(spark):
    labels = dict(sample("documents", "doc_id", "lang"))
    rows = collect_sorted_rows(queries.language_id(spark, get_data_dir("sf0.01")))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, *_ in rows if held_out]
        )
        >= 0.99
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_classifies_edge_case_rows_independently(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 !?"),
        (4, "THE DOG " * 50_000),
        *[(5, "Лиса!")] * 2,
        (None, "über den"),
    ]
    predictions = collect_sorted_rows(profiles.identify(table(spark, rows)))
    assert [lang for _, lang, *_ in predictions] == [
        "de",
        "und",
        "und",
        "und",
        "en",
        "ru",
        "ru",
    ]
    assert all(
        (score == 0) == (margin == 0) == (lang == "und")
        for _, lang, score, margin, _ in predictions
    )
    assert profiles.languages == ("de", "en", "ru")


def plain_profile(text: str) -> np.ndarray:
    def encode_char(char: str, position: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(char.encode()).digest(512), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return sum(
        encode_char(a, 0) * encode_char(b, 1) * encode_char(c, 2)
        for a, b, c in set(zip(normalized, normalized[1:], normalized[2:]))
    )


def test_languages_and_scores_match_bipolar_vector_reference(spark, profiles):
    prototypes = {lang: plain_profile(text) for text, lang in LABELLED_TEXTS[:3]}
    texts = ["The dog, the fox.", "Über den Hund 12 gehen", "рыжая собака!", "zzz qqq"]
    expected = []
    for doc_id, vector in enumerate(map(plain_profile, texts)):
        similarities = [
            (
                vector
                @ prototype
                / np.sqrt((vector @ vector) * (prototype @ prototype)),
                lang,
            )
            for lang, prototype in prototypes.items()
        ]
        expected.append(
            (doc_id, max(similarities)[1], pytest.approx(max(0, max(similarities)[0])))
        )
    assert [
        row[:3]
        for row in collect_sorted_rows(
            profiles.identify(table(spark, list(enumerate(texts))))
        )
    ] == expected


def test_encoding_is_order_sensitive_and_ignores_case_and_separators():
    encoder = _Encoder(4096)
    clean_vector, noisy_vector, reversed_vector = map(
        encoder.bundle, encoder.ngrams(pa.array(["abc def", "ABC, 12 def!", "fed cba"]))
    )
    assert np.array_equal(clean_vector, noisy_vector)
    assert abs(clean_vector @ reversed_vector) / (clean_vector @ clean_vector) < 0.08


def test_profiles_match_after_repartitioning_and_save_load_round_trip(
    spark, profiles, tmp_path
):
    single_partition_df = table(
        spark, LABELLED_TEXTS[::-1], "text string, lang string"
    ).coalesce(1)
    LanguageProfiles.fit(single_partition_df).save(spark, f"{tmp_path}/p")
    loaded = LanguageProfiles.load(spark, f"{tmp_path}/p")
    assert loaded.languages == profiles.languages
    assert np.array_equal(loaded.prototypes, profiles.prototypes)
    assert np.array_equal(loaded.mirrors, profiles.mirrors)


def test_mirrors_equal_prototypes_of_reversed_texts(spark, profiles):
    reversed_df = table(
        spark,
        [(text and text[::-1], lang) for text, lang in LABELLED_TEXTS],
        "text string, lang string",
    )
    assert np.array_equal(
        LanguageProfiles.fit(reversed_df).prototypes, profiles.mirrors
    )


def test_handles_ties_and_empty_tables(spark, profiles):
    tied_profiles = LanguageProfiles(
        ("a", "b"), profiles.prototypes[[1, 1]], profiles.mirrors[[1, 1]]
    )
    empty_profiles = LanguageProfiles.fit(table(spark, [], "text string, lang string"))
    docs_df = table(spark, [(1, "the dog")])
    assert collect_as_dict(tied_profiles.identify(docs_df), "doc_id", "lang_pred") == {
        1: "a"
    }
    assert collect_sorted_rows(empty_profiles.identify(docs_df)) == [
        (1, "und", 0.0, 0.0, 7)
    ]
    assert collect_sorted_rows(profiles.identify(table(spark, []))) == []
