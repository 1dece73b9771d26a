import itertools
import random
import struct
from collections import Counter

import pytest
import xxhash

from tastegraph.llm import queries
from tastegraph.llm.inputs import assign_cyclic_weights
from tastegraph.llm.mixing import mix_sources, compute_source_targets
from tastegraph.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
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
    get_physical_plan,
    collect_sorted_rows,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_source_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3.0 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mix_matches_targets(result, rows):
    doc_sizes = {doc_id: len(tokenize_on_whitespace(text)) for doc_id, _, text in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source, _ in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_source_targets(source_sizes)
    result = result.toArrow()
    assert collect_as_dict(result, "doc_id", "size") == doc_sizes
    for row in result.to_pylist():
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def make_skewed_rows():
    rng = random.Random(2)
    sources = (
        ["hot"] * 300
        + ["Zeta"] * 3
        + [None] * 40
        + ["é"] * 25
        + ["😀"] * 60
        + ["￮"] * 10
    )
    rows = [
        ("blank", None),
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("hot", make_random_text(rng, 5000)),
    ]
    rows += [
        (source, make_random_text(rng, rng.randrange(1, 60))) for source in sources
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_sample_corpus_mix_meets_targets_without_python_udfs(spark):
    result = queries.source_mix(spark, get_data_dir("sf0.01"))
    assert_mix_matches_targets(result, sample("documents", "doc_id", "source", "text"))
    assert not [
        name
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if name in get_physical_plan(result)
    ]


def test_handles_small_null_and_empty_sources_and_edge_case_rows(spark):
    docs = table(
        spark, add_duplicate_and_null_ids(make_skewed_rows()), SOURCE_DOCS_SCHEMA
    )
    assert_mix_matches_targets(
        mix_sources(docs, assign_cyclic_weights(docs)).documents, make_skewed_rows()
    )


def test_handles_many_sources_and_a_hot_key_without_broadcast(spark):
    rng = random.Random(3)
    sources = [None] * 700 + [f"site{i}.example" for i in range(1000)]
    rows = [
        (doc_id, source, make_random_text(rng, int(rng.paretovariate(1.2))))
        for doc_id, source in enumerate(sources)
    ]
    docs = table(spark, rows, SOURCE_DOCS_SCHEMA)
    with settings(spark, LARGE_SCALE_CONF):
        assert_mix_matches_targets(
            mix_sources(docs, assign_cyclic_weights(docs), block_words=4).documents,
            rows,
        )


@pytest.mark.parametrize("unit", [1e-30, 0.1, 1e30])
@pytest.mark.parametrize(
    "share, expected", [(0, [0, 0, 0]), (1, [3, 27, 81]), (5, [3, 30, 300])]
)
def test_targets_depend_on_weight_ratios_and_are_capped(spark, unit, share, expected):
    sizes = table(
        spark, [("a", 1), ("b", 10), ("c", 100)], "source string, words bigint"
    )
    weights = table(
        spark,
        [("a", unit), ("b", unit), ("c", 3 * unit)],
        "source string, weight double",
    )
    targets = compute_source_targets(
        sizes.withColumn("size", sizes.words), weights, share, 3
    ).frame
    assert [row[-1] for row in collect_sorted_rows(targets)] == pytest.approx(expected)


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - 2**64 * (state >> 63)


def reference_word_positions(rows: list[tuple], block_words: int) -> list[tuple]:
    """Return ``(slot, slot_offset, doc_id, word_index)`` for every word in the mix, in schedule order."""
    sizes = Counter(
        source for _, source, text in rows for _ in tokenize_on_whitespace(text)
    )
    blocks_by_source = {}
    for source, target in reference_source_targets(sizes).items():
        epoch_docs = [
            (epoch, row[0], len(tokenize_on_whitespace(row[2])))
            for epoch in range(3)
            for row in rows
            if row[1] == source
        ]
        epoch_docs.sort(
            key=lambda entry: (
                entry[0],
                spark_hash(
                    bytes(4), *(struct.pack("<q", field) for field in entry[:2])
                ),
            )
        )
        words = [
            (doc_id, word_index)
            for _, doc_id, size in epoch_docs
            for word_index in range(size)
        ][: int(target + 0.5)]
        blocks_by_source[source] = list(itertools.batched(words, block_words))
    source_order = sorted(
        blocks_by_source, key=lambda source: spark_hash(source.encode())
    )
    block_sources = [
        source for source in source_order for _ in blocks_by_source[source]
    ]
    n_bits = (len(block_sources) - 1).bit_length()
    positions = []
    for slot in range(2**n_bits):
        if (index := int(f"{slot:0{n_bits}b}"[::-1], 2)) < len(block_sources):
            positions += [
                (slot, offset, *word)
                for offset, word in enumerate(
                    blocks_by_source[block_sources[index]].pop(0)
                )
            ]
    return positions


def test_schedule_and_sampled_counts_match_word_level_reference(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, "aaaaaabbcd"[doc_id % 10], make_random_text(rng, rng.randrange(1, 40)))
        for doc_id in range(60)
    ]
    docs = table(spark, rows, SOURCE_DOCS_SCHEMA)
    expected = reference_word_positions(rows, 16)
    mix = mix_sources(docs, assign_cyclic_weights(docs), block_words=16)
    segments = collect_sorted_rows(mix.pieces.drop("source", "epoch"))
    assert [
        (slot, offset + i, doc_id, start + i)
        for slot, offset, doc_id, start, size in segments
        for i in range(size)
    ] == expected
    assert Counter(collect_as_dict(mix.documents, "doc_id", "taken")) == Counter(
        word[2] for word in expected
    )


def test_schedule_is_deterministic_and_every_prefix_keeps_source_proportions(spark):
    docs = table(spark, make_skewed_rows(), SOURCE_DOCS_SCHEMA)
    mixes = (
        mix_sources(df, assign_cyclic_weights(docs), block_words=16)
        for df in (docs, docs.coalesce(1))
    )
    segments, coalesced_segments = (collect_sorted_rows(mix.pieces) for mix in mixes)
    assert segments == coalesced_segments
    source_by_slot, slot_sizes = {}, Counter()
    for slot, offset, source, *_, n_words in segments:
        assert (source_by_slot.setdefault(slot, source), slot_sizes[slot]) == (
            source,
            offset,
        )
        slot_sizes[slot] += n_words
    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    assert sum(size != 16 for size in slot_sizes.values()) <= len(total_counts)
    for n_seen, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[name] - n_seen * total_counts[name] / len(source_by_slot)
            )
            < 5
            for name in total_counts
        )


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = table(
        spark, [(1, "a", "x y"), (2, "b", "x"), (3, "c", "x")], SOURCE_DOCS_SCHEMA
    )
    weights = table(
        spark,
        [("a", 1.0), ("a", None), ("b", 0.0), ("unused", 5.0)],
        "source string, weight double",
    )
    assert collect_as_dict(mix_sources(docs, weights).documents, "doc_id", "taken") == {
        1: 4,
        2: 0,
        3: 0,
    }


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], SOURCE_DOCS_SCHEMA)
    assert (
        collect_sorted_rows(mix_sources(docs, assign_cyclic_weights(docs)).documents)
        == []
    )
