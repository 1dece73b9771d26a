import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegraph.llm import queries
from tastegraph.llm.license_templates import NOTICE_TEMPLATES, Template
from tastegraph.llm.licenses import SuffixAutomaton, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_alphanumeric, sample, table
from tests.support import collect_as_dict, collect_sorted_rows

LICENSE_BY_PHRASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

words = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(words, max_size=4), words, st.integers(1, 3))
def test_suffix_automaton_finds_all_maximal_matches(sequences, text, min_length):
    expected = []
    for seq_id, sequence in enumerate(sequences):
        for start in range(len(text)):
            for seq_start in range(len(sequence)):
                length = [
                    *(a == b for a, b in zip(text[start:], sequence[seq_start:])),
                    False,
                ].index(False)
                if length >= min_length and not (
                    start and seq_start and text[start - 1] == sequence[seq_start - 1]
                ):
                    expected.append(
                        (seq_id, (start + length, seq_start + length, length))
                    )
    assert sorted(
        SuffixAutomaton(sequences).maximal_matches(text, min_length)
    ) == sorted(expected)


def test_reports_every_occurrence_of_base_phrases(spark, tmp_path):
    texts = (
        [text for (text,) in sample("documents", "text")]
        + EDGE_CASE_TEXTS
        + [notice.text for notice in NOTICE_TEMPLATES]
    )
    texts += [
        "cc by",
        "nc",
        "CC-BY-NC-SA cc by cc by nc;" * 3000,
        "under the MIT, or the MIT license",
    ]
    texts += [
        "under the mit under the MIT License the mit license; apache_license\nversion 2"
    ]
    texts += ["Apache license version 20"]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    for (doc_id, text), row in zip(enumerate(texts), rows, strict=True):
        tokens = tokenize_alphanumeric(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_BY_PHRASE.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[:5] == (
            doc_id,
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row[5] == ",".join(labels) and set(labels) <= set(row[6].split(","))
        assert row[7] == 1 if matches else 0 <= row[7] <= 1
    assert {"gpl-3", "all-rights-reserved"} <= {row[6] for row in rows}


def test_distinguishes_similar_notices(spark):
    labels = collect_as_dict(
        scan_licenses(
            table(spark, list(enumerate(notice.text for notice in NOTICE_TEMPLATES)))
        ),
        "doc_id",
        "labels",
    )
    assert labels == {
        doc_id: [notice.label] for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    }


def make_gnu_header(variant: str, version: str) -> str:
    """Return a GNU license header for a synthetic source file."""
    return f"""
     * Gizmo is free software; you may redistribute it and/or
     * modify it under the terms of the GNU {variant}General Public
     * License as published by the Free Software Foundation; either
     * version {version} of the License, or (at your option) any later version.
     * It comes WITHOUT ANY WARRANTY. See the GNU {variant}General Public License for more details."""


def test_labels_gnu_license_variants_and_spdx_tags(spark):
    expected = {
        make_gnu_header("", "2"): ["gpl-2"],
        make_gnu_header("", "2").replace("Gizmo", "This library"): ["gpl-2"],
        make_gnu_header("", "3"): ["gpl-3"],
        make_gnu_header("", "1"): [],
        make_gnu_header("Library ", "2"): ["lgpl-2"],
        make_gnu_header("Lesser ", "2"): ["lgpl"],
        make_gnu_header("Lesser ", "2.1"): ["lgpl-2.1"],
        make_gnu_header("Lesser ", "3"): ["lgpl-3"],
        make_gnu_header("Affero ", "3"): ["agpl-3"],
        make_gnu_header("Imaginary ", "3"): [],
        "// SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
        "# SPDX-License-Identifier: AGPL-3.0-only": ["agpl-3"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["lgpl-2.1"],
        "SPDX-License-Identifier: GPL-3.0+": ["gpl-3"],
        "Released under the GNU Affero General Public License v3.0.": ["agpl-3"],
    }
    actual = collect_sorted_rows(scan_licenses(table(spark, list(enumerate(expected)))))
    assert [row[4] for row in actual] == list(expected.values())
    assert all(score < 1 for _, _, _, score, labels in actual if not labels)


def test_matches_are_chained_across_small_edits_but_not_across_long_gaps(spark):
    notice = tokenize_alphanumeric(NOTICE_TEMPLATES[0].text)
    edited = [
        "intro",
        *notice[:20],
        "acme",
        "widgets",
        *notice[23:50],
        *notice[52:],
        "outro",
    ]
    with_long_gap = [*notice[:40], *["filler"] * 100, *notice[40:]]
    texts = [
        " ".join(tokens)
        for tokens in (edited, with_long_gap, notice[40:] + notice[:40])
    ]
    (_, _, [span], score, labels), *unmatched_rows = collect_sorted_rows(
        scan_licenses(table(spark, list(enumerate(texts))))
    )
    assert (span["first_word"], span["end_word"], span["covered"]) == (
        1,
        len(edited) - 1,
        len(notice) - 5,
    )
    assert (span["template_first"], span["template_end"], score, labels) == (
        0,
        len(notice),
        span["coverage"],
        ["mit"],
    )
    assert all(row[2] == [] and 0.4 < row[3] < 0.6 for row in unmatched_rows)


def test_handles_null_and_duplicate_ids_empty_input_and_invalid_templates(spark):
    docs = table(spark, [(None, "cc by nc"), (1, None), (1, None)])
    assert [(row[0], row[4]) for row in collect_sorted_rows(scan_licenses(docs))] == [
        (None, ["cc-by-nc"]),
        (1, []),
        (1, []),
    ]
    assert collect_sorted_rows(scan_licenses(table(spark, []))) == []
    with pytest.raises(ValueError, match="min_match"):
        scan_licenses(docs, [Template("short", "two words")])
