import base64
import random
import string
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tastegraph.llm import stages
from tastegraph.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_random_text,
    sample,
    table,
    add_duplicate_and_null_ids,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.support import get_data_dir, get_file_mtimes, collect_sorted_rows

SCALE = "sf0.001"
UNUSABLE_DOCS = [
    (-1, None, "en", None),
    (-2, "", None, "src0"),
    (-3, "12 34 !!", "en", "src0"),
    (-4, "λόγος και ψυχή", None, None),
]


def test_each_stage_transforms_previous_stage_output(spark):
    rows = sample("documents", "doc_id", "text", "lang", "source", scale=SCALE)
    docs = table(
        spark, add_duplicate_and_null_ids(UNUSABLE_DOCS + rows), DOCUMENTS_SCHEMA
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, get_data_dir(SCALE))).frame
        assert output_df.drop(stages.MIX_ORDER).dtypes == docs.dtypes
        docs = output_df
        stage_outputs.append(collect_sorted_rows(docs.select("doc_id", "text")))
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs

    texts = {row[0]: row[1] for row in rows}
    assert {doc_id for doc_id, _ in language_filtered} == {*texts, None}
    clusters, _ = reference_jaccard_join(list(texts.items()))
    assert deduplicated == [
        (doc_id, texts[doc_id])
        for doc_id, _, min_doc_id in clusters
        if doc_id == min_doc_id
    ]
    hits = reference_contamination(
        deduplicated, sample("benchmark", "item_id", "text", scale=SCALE)
    )
    assert decontaminated == [
        (doc_id, texts[doc_id]) for doc_id, _, n_hit, _ in hits if not n_hit
    ]
    assert len(rows) > len(deduplicated) > len(decontaminated)
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) in (2, 3)
    records = corpus_pipeline.STAGES[-1][1](spark, docs, get_data_dir(SCALE))
    assert [row[0] for row in collect_sorted_rows(records)] == [
        doc_id for doc_id, _ in mixed
    ]


def test_records_follow_schedule_and_every_window_matches_target_weights(spark):
    rng = random.Random(3)
    sizes = {"a": 2400, "b": 1800, "c": 1200}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = table(
        spark,
        [
            (doc_id, make_random_text(rng, 100), None, source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENTS_SCHEMA,
    )
    mixed = materialize(
        stages.mix_to_weights(spark, docs.withColumn(stages.MIX_ORDER, docs.text), "")
    ).frame
    order = [
        row[0]
        for row in sorted(
            collect_sorted_rows(stages.write_tokens(spark, mixed, "")),
            key=lambda row: row[1],
        )
    ]
    assert order == [
        doc_id
        for _, doc_id in collect_sorted_rows(mixed.select(stages.MIX_ORDER, "doc_id"))
    ]
    assert len(set(order)) < len(order) == 5400 and all(
        a != b for a, b in zip(order, order[1:])
    )
    for start in range(0, 4500, 450):
        window_counts = Counter(
            sources[doc_id] for doc_id in order[start : start + 900]
        )
        assert window_counts == pytest.approx({"a": 150, "b": 300, "c": 450}, abs=45)


def test_multi_megabyte_text_is_not_truncated_by_any_stage(spark):
    docs = table(
        spark,
        [
            (1, "some words " * 300_000, "en", None),
            (2, "Some words " * 300_001, "en", None),
        ],
        DOCUMENTS_SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, get_data_dir(SCALE))).frame
    assert [row[:3] for row in collect_sorted_rows(docs)] == [(1, 0, 600_001)]


def test_language_filter_keeps_only_requested_languages(spark):
    rows = sample("documents", "doc_id", "text", "lang", "source", scale=SCALE)
    filtered_df = stages.keep_known_languages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), "", languages=["de", "fr"]
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == sorted(
        row[0] for row in rows if row[2] in ("de", "fr")
    )
    with pytest.raises(ValueError, match="labelled as xx"):
        corpus_pipeline.run(spark, get_data_dir(SCALE), languages=["xx"])


def test_noise_rejection_rate_is_similar_at_adjacent_lengths(spark):
    # The noise strings are synthetic.
    rng, rows = random.Random(4), sample(
        "documents", "doc_id", "text", "lang", "source", scale=SCALE
    )
    noise = ["".join(rng.choices(string.ascii_lowercase, k=200)) for _ in range(200)]
    rows += [
        (None, text[:size], None, f"noise {size}")
        for size in (7, 8, 50, 199, 200)
        for text in noise
    ]
    retained = Counter(
        row[3]
        for row in collect_sorted_rows(
            stages.keep_known_languages(spark, table(spark, rows, DOCUMENTS_SCHEMA), "")
        )
    )
    assert (
        abs(retained["noise 7"] - retained["noise 8"]) < 30
        and abs(retained["noise 199"] - retained["noise 200"]) < 4
    )
    assert retained["noise 8"] > retained["noise 50"] and retained["noise 199"] < 12


def test_language_filter_keeps_texts_too_short_to_classify(spark):
    rows = [
        (1, "the river rose in the night", "en", None),
        (2, "I.", None, None),
        (3, "Oh, 42!", None, None),
    ]
    filtered_df = stages.keep_known_languages(
        spark, table(spark, UNUSABLE_DOCS + rows, DOCUMENTS_SCHEMA), get_data_dir(SCALE)
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [1, 2, 3]


def test_language_filter_drops_long_random_strings(spark):
    # The noise strings are synthetic.
    rng = random.Random(1)
    rows = sample("documents", "doc_id", "text", "lang", "source", scale=SCALE)
    noise = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=size))
        for size in (400, 4000, 100_000)
    ]
    noise.append(base64.b64encode(rng.randbytes(20_000)).decode())
    docs = table(
        spark,
        rows + [(-i, text, None, None) for i, text in enumerate(noise, 1)],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = stages.keep_known_languages(spark, docs, get_data_dir(SCALE))
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == sorted(
        row[0] for row in rows
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = table(
        spark,
        [(doc_id, text, None, None) for doc_id, text, *_ in UNUSABLE_DOCS],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            stages.keep_known_languages(spark, docs, get_data_dir(SCALE))
        )
    ] == [-4]


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(7, "some words", "en", None)], [(7, 0, 3)])]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, expected):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert [
        row[:3]
        for row in collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)))
    ] == expected


def test_failed_run_resumes_after_completed_stages(spark, tmp_path):
    rows = [
        (7, "some words", "en", None),
        (8, "Some words", "en", None),
        (9, "other words", "en", None),
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    checkpoint_mtimes = get_file_mtimes(f"{tmp_path}/work")
    assert {
        path.parent.name for path in checkpoint_mtimes if path.name == "_SUCCESS"
    } == {"language_id", "near_duplicates"}

    table(spark, [(1, "other")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    records = corpus_pipeline.run(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    assert [row[:3] for row in collect_sorted_rows(records)] == [(7, 0, 3)]
    assert checkpoint_mtimes.items() <= get_file_mtimes(f"{tmp_path}/work").items()
