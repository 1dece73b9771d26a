import os
import random
from collections import defaultdict

from tastegraph.llm import queries
from tastegraph.llm.line_dedup import drop_repeated_lines
from tastegraph.llm.suffix_array import build_suffix_array
from tastegraph.session import settings
from tastegraph.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, sample, table, add_duplicate_and_null_ids
from tests.support import LARGE_SCALE_CONF, get_data_dir, collect_sorted_rows


def reference_line_dedup(docs: list[tuple], min_bytes: int) -> list[tuple]:
    """Deduplicate runs of lines by brute force, comparing the suffix at each line with those at its earlier occurrences."""
    suffixes_by_line, rows = defaultdict(list), []
    for doc_id, text in sorted(docs):
        lines, deleted = () if text is None else tuple(text.split("\n")), set()
        for i, line in enumerate(lines):
            run = max(
                (
                    os.path.commonprefix([lines[i:], suffix])
                    for suffix in suffixes_by_line[line]
                ),
                key=len,
                default=(),
            )
            if sum(len(repeated.encode()) + 1 for repeated in run) >= min_bytes:
                deleted.update(range(i, i + len(run)))
            suffixes_by_line[line].append(lines[i:])
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        rows.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                len(deleted),
                sum(i - 1 not in deleted for i in deleted),
            )
        )
    return rows


def test_suffix_array_is_sorted_with_correct_lcp_lengths(spark):
    rng = random.Random(10)
    sequences = [[], [7], [7], [1] * 21, [1, 2] * 9]
    sequences += [
        [rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(30)
    ]
    sequences += [sequences[-1], sequences[-2][:-1] + [2**40]]
    actual = build_suffix_array(
        create_small_dataframe(
            spark, list(enumerate(sequences)), "sequence bigint, symbols array<bigint>"
        )
    )
    actual = sorted(collect_sorted_rows(actual), key=lambda row: row[2])
    suffixes = [tuple(sequences[seq_id][offset:]) for seq_id, offset, _, _ in actual]
    assert suffixes == sorted(
        tuple(symbols[i:]) for symbols in sequences for i in range(len(symbols))
    )
    assert [row[2] for row in actual] == list(range(len(actual)))
    assert [row[3] for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]


def test_matches_reference_on_sample_corpus(spark):
    expected = reference_line_dedup(sample("documents", "doc_id", "text"), 50)
    assert any(0 < n_deleted < n_lines for _, _, n_lines, n_deleted, _ in expected)
    assert (
        collect_sorted_rows(queries.line_dedup(spark, get_data_dir("sf0.01")))
        == expected
    )


def test_matches_reference_on_overlapping_runs_and_edge_case_rows(spark):
    rng = random.Random(11)
    lines = ["", "a", "b\r", "éé", "a longer line", "a line that is long enough alone"]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {i}"], k=rng.randrange(1, 14)))
        for i in range(150)
    ]
    docs = list(
        zip(
            rng.sample(range(-500, 500), 200),
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "b\r\n" * 15, *texts[:20], *texts],
        )
    )
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_sorted_rows(
            drop_repeated_lines(
                table(spark, add_duplicate_and_null_ids(docs)), min_bytes=20
            )
        )
    assert [(*row, len(runs)) for *row, runs in actual] == reference_line_dedup(
        docs, 20
    )


def test_empty_or_duplicate_free_input_is_unchanged(spark):
    assert collect_sorted_rows(drop_repeated_lines(table(spark, [(1, "a\nb\n")]))) == [
        (1, "a\nb\n", 3, 0, [])
    ]
    assert collect_sorted_rows(drop_repeated_lines(table(spark, []))) == []
