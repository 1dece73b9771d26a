import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tastegraph.cli import main
from tastegraph.incremental import versioned
from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.crawl import AdjacencyTable
from tastegraph.incremental.lists import PublishedLists, diff_lists
from tastegraph.incremental.ratings import CurrentRatings, split_into_monthly_batches
from tastegraph.incremental.versioned import VersionedTable
from tastegraph.jobs.merging import write_merged_ratings
from tastegraph.operators.cooccurrence import cooccurrence
from tastegraph.operators.ratings import rated_cells
from tastegraph.plans import streams, updates
from tastegraph.session import TASK_ROWS_KEY, settings
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests import samples
from tests.query_cases import EXACT_QUERY_CASES
from tests.samples import LINKS_SCHEMA, timestamp_at_day, make_rating_log_rows
from tests.support import assert_same_rows, run_sql, collect_sorted_rows

SCHEMA = "key string, value int"


def test_commit_upserts_by_key_and_skips_duplicate_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    assert table.read().isEmpty()
    assert table.commit(
        "first/1:*", create_small_dataframe(spark, [("a", 1), ("b", 1)], SCHEMA)
    )
    assert table.commit(
        "second", create_small_dataframe(spark, [("b", None), ("c", 2)], SCHEMA)
    )
    assert not table.commit(
        "first/1:*", create_small_dataframe(spark, [("b", 9)], SCHEMA)
    )
    assert table.batches() == ["first/1:*", "second"]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 2)]
    assert collect_sorted_rows(
        table.read(
            only=create_small_dataframe(spark, [("b",)], "key string"), before="second"
        )
    ) == [("b", 1)]


def test_interrupted_commit_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit("first", create_small_dataframe(spark, [("a", 1)], SCHEMA))
    table.commit("second", create_small_dataframe(spark, [("a", 2)], SCHEMA))
    # Simulate an interrupted commit: the data files exist, but the _SUCCESS marker does not.
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.commit("second", create_small_dataframe(spark, [("a", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_compaction_limits_files_read_and_preserves_batch_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], fold={"value": F.sum("value")}
    )
    for batch_id in [*range(7), 0]:
        table.commit(
            f"batch{batch_id}", create_small_dataframe(spark, [("a", 1)], SCHEMA)
        )
    assert collect_sorted_rows(table.read()) == [("a", 7)]
    assert collect_sorted_rows(spark.read.parquet(*table.read().inputFiles())) == [
        ("a", 1),
        ("a", 2),
        ("a", 4),
    ]
    assert collect_sorted_rows(table.read(before="batch3")) == [("a", 3)]


def test_compacting_recent_batches_preserves_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], deleted=isnull("value")
    )
    for batch_id, row in enumerate(
        [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("a", None), ("b", 3)]
    ):
        table.commit(f"batch{batch_id}", create_small_dataframe(spark, [row], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("b", 3), ("c", 1)]


def make_month_boundary_log(spark, max_day: float = 400):
    events = [
        (1, 2.0, 30.99),
        (1, 2.0, 30.99),
        (2, 5.0, 31),
        (3, None, 32),
        (4, 3.0, 58.99),
        (5, None, 365),
    ]
    rows = [
        (rating_id, 1, "x", rating, None, timestamp_at_day(day))
        for rating_id, rating, day in events
        if day <= max_day
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["ratings"])


def test_monthly_batches_use_utc_and_merge_in_any_order(spark, tmp_path):
    batches = list(split_into_monthly_batches(make_month_boundary_log(spark)).items())
    assert [batch_df.count() for _, batch_df in batches] == [2, 3, 1]
    ratings = CurrentRatings(spark, f"{tmp_path}/ratings")
    for batch_name, batch_df in batches[::-1] + batches:
        ratings.merge(batch_name, batch_df)
    assert collect_sorted_rows(ratings.table.read()) == [
        (1, "x", 3.0, 4, timestamp_at_day(30.99), 3)
    ]


def test_later_run_completes_partially_merged_month(spark, tmp_path):
    for run, max_day in enumerate([32, 32, 400]):
        make_month_boundary_log(spark, max_day).write.parquet(f"{tmp_path}/log{run}")
        main(["update-ratings", f"{tmp_path}/log{run}", f"{tmp_path}/ratings"])
    ratings = CurrentRatings(spark, f"{tmp_path}/ratings")
    assert collect_sorted_rows(ratings.table.read()) == [
        (1, "x", 3.0, 4, timestamp_at_day(30.99), 3)
    ]
    assert collect_sorted_rows(
        ratings.quarantine.read().select("rating_id", "reason")
    ) == [(3, "bad_rating"), (5, "bad_rating")]


def test_catch_up_handles_out_of_order_overlapping_and_replayed_batches(
    spark, tmp_path
):
    log_df = make_month_boundary_log(spark)
    ratings = CurrentRatings(spark, f"{tmp_path}/ratings")
    for predicate in ("rating_id >= 3", "rating_id <= 4"):
        ratings.catch_up(log_df.filter(predicate))
    assert not ratings.merge("the same rows under a new name", log_df)
    assert collect_sorted_rows(ratings.table.read()) == [
        (1, "x", 3.0, 4, timestamp_at_day(30.99), 3)
    ]
    assert collect_sorted_rows(ratings.quarantine.read().select("rating_id")) == [
        (3,),
        (5,),
    ]


def test_single_user_merge_prunes_history_files(spark, tmp_path, monkeypatch):
    log_df = spark.range(2000).selectExpr(
        "id div 2 AS user_id", "string(id % 2) AS movie_id", "3D AS rating"
    )
    model = CooccurrenceCounts(spark, str(tmp_path))
    scanned_files = set()
    with settings(spark, {TASK_ROWS_KEY: 1000}):
        model.histories.commit("all", log_df)
    model.counts.commit("all", cooccurrence(log_df))
    stored_files = set(model.histories.read().inputFiles())
    original_scan = model.histories._scan

    def scan_spy(*args):
        scanned_files.update((df := original_scan(*args)).inputFiles())
        return df

    monkeypatch.setattr(model.histories, "_scan", scan_spy)
    model.merge(
        "one",
        create_small_dataframe(
            spark, [(7, "0", 1.0), (7, "new", 1.0)], samples.RATINGS_SCHEMA
        ),
    )
    assert (len(stored_files), len(scanned_files & stored_files)) == (32, 1)
    assert collect_sorted_rows(model.counts.read().filter("movie_a = '0'")) == [
        ("0", "0", 1000),
        ("0", "1", 1000),
        ("0", "new", 1),
    ]


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).commit(
        "inherited", create_small_dataframe(spark, [("a", 0)], SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, expire=True)
    for batch_id in (1, 2, 1):
        table.commit(
            f"batch{batch_id}",
            create_small_dataframe(spark, [("a", batch_id)], SCHEMA),
            replace=True,
        )
    assert [
        any(version_dir.glob("part-*")) for version_dir in sorted(tmp_path.iterdir())
    ] == [True, False, True]
    assert (
        collect_sorted_rows(table.read(before="batch1")),
        collect_sorted_rows(table.read()),
    ) == ([("a", 0)], [("a", 2)])
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(before="batch2")


@pytest.mark.parametrize(
    ("query", "writes"),
    [
        (updates.refresh_recommendations, 3),
        (updates.pagerank_warm_start, 2),
        (streams.stream_answer_requests, 3),
    ],
    ids=["lists", "ranks", "answers"],
)
def test_retrying_after_each_write_failure_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, query, writes
):
    tables = {
        "ratings": samples.make_rating_log_rows(samples.RATINGS, first_id=320),
        "rec_requests": [(1, 1, None, timestamp_at_day(400))],
        "links": [(*link, None) for link in samples.to_edge_list(samples.WEB_GRAPH)],
        "recrawls": [(1, "c", timestamp_at_day(0), ["new"])],
    }
    for table_name, rows in tables.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[table_name]).toArrow(),
            tmp_path / f"{table_name}.parquet",
        )
    original_write = DataFrameWriter.parquet
    failed_targets = set()

    def fail_once_per_target(writer, path):
        """Fail the first write to each output target, leaving data files but no _SUCCESS marker."""
        original_write(writer, path)
        if (
            path.startswith(f"{tmp_path}/out")
            and (target := re.sub("-[0-9a-f]{8}x", "", path)) not in failed_targets
        ):
            failed_targets.add(target)
            Path(path, "_SUCCESS").unlink()
            raise OSError("stopped on purpose")

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_once_per_target)
    for _ in range(writes):
        with pytest.raises(Exception, match="stopped on purpose"):
            query(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        query(spark, str(tmp_path), f"{tmp_path}/out"),
        run_sql(EXACT_QUERY_CASES[query], str(tmp_path)),
    )


def test_cli_updates_counts_and_links(spark, tmp_path):
    make_month_boundary_log(spark).write.parquet(f"{tmp_path}/log")
    create_small_dataframe(
        spark, [(1, "a", timestamp_at_day(0), ["b"])], SCHEMAS["recrawls"]
    ).write.parquet(f"{tmp_path}/fetches")
    main(["update-counts", f"{tmp_path}/log", f"{tmp_path}/model", "first"])
    main(["update-links", f"{tmp_path}/fetches", f"{tmp_path}/links", "first"])
    assert collect_sorted_rows(
        CooccurrenceCounts(spark, f"{tmp_path}/model").counts.read()
    ) == [("x", "x", 1)]
    assert collect_sorted_rows(AdjacencyTable(spark, f"{tmp_path}/links").read()) == [
        ("a", ["b"], 1, "added")
    ]


def test_counts_recover_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    rows = make_rating_log_rows(samples.RATINGS + samples.RATINGS[:4])
    first_df, second_df, third_df = (
        create_small_dataframe(spark, rows[offset::3], SCHEMAS["ratings"])
        for offset in range(3)
    )
    model = CooccurrenceCounts(spark, str(tmp_path))
    model.merge("first", first_df)

    def fail_commit(*_):
        raise OSError("stopped")

    monkeypatch.setattr(model.counts, "commit", fail_commit)
    with pytest.raises(OSError, match="stopped"):
        model.merge("second", second_df)
    restarted_model = CooccurrenceCounts(spark, str(tmp_path))
    assert_same_rows(restarted_model.counts.read(), cooccurrence(rated_cells(first_df)))

    for batch_name, batch_df in (
        ("third", third_df),
        ("second", second_df),
        ("sent again under a new name", first_df),
    ):
        restarted_model.merge(batch_name, batch_df)
    assert restarted_model.counts.read_batch("sent again under a new name").isEmpty()
    assert_same_rows(
        restarted_model.counts.read(),
        cooccurrence(
            create_small_dataframe(spark, samples.RATINGS, samples.RATINGS_SCHEMA)
        ),
    )


def test_applying_diff_produces_new_lists_and_is_idempotent(spark, tmp_path):
    schema = "user_id bigint, position int, movie_id string"
    new_df = create_small_dataframe(
        spark, [(1, 1, "a"), (1, 2, "c"), (3, 1, "a")], schema
    )
    published_lists = PublishedLists(spark, str(tmp_path))
    published_lists.publish(
        "old",
        create_small_dataframe(spark, [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")], schema),
    )
    changes_df = diff_lists(published_lists.table.read(), new_df)
    assert collect_sorted_rows(changes_df) == [
        (1, 2, "b", "c", "update"),
        (2, 1, "a", None, "delete"),
        (3, 1, None, "a", "insert"),
    ]
    for batch_name in ("changes", "changes", "the same changes"):
        published_lists.apply(batch_name, changes_df)
        assert_same_rows(published_lists.table.read(), new_df)


def test_failed_and_stale_fetches_do_not_overwrite_current_links(spark, tmp_path):
    table = AdjacencyTable(spark, str(tmp_path))
    initial_links = [
        ("a", "b"),
        ("b", "c"),
        ("b", "a"),
        ("b", "c"),
        ("c", "a"),
        ("d", ""),
    ]
    table.load_crawl(create_small_dataframe(spark, initial_links, LINKS_SCHEMA))
    early_fetches = [
        (1, "a", timestamp_at_day(5), ["y"]),
        (2, "a", timestamp_at_day(5), ["z", None, "", "a", "z"]),
    ]
    early_fetches += [
        (3, "c", timestamp_at_day(5), []),
        (4, "", timestamp_at_day(5), ["a"]),
    ]
    late_fetches = [
        (5, "a", timestamp_at_day(4), ["stale"]),
        (6, "a", timestamp_at_day(9), None),
        (7, "b", timestamp_at_day(9), None),
        (8, "d", timestamp_at_day(1), ["a"]),
    ]
    for batch_name, rows in (
        ("early", early_fetches),
        ("late", late_fetches),
        ("early again", early_fetches),
    ):
        table.merge(
            batch_name, create_small_dataframe(spark, rows, SCHEMAS["recrawls"])
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", ["a", "z", "z"], 2, "replaced"),
        ("b", ["a", "c", "c"], None, "kept"),
        ("c", [], 3, "replaced"),
        ("d", ["a"], 8, "added"),
    ]


def test_merges_sources_by_priority_and_quarantines_invalid_records(spark, tmp_path):
    # The malformed records are synthetic test data.
    rows = make_rating_log_rows(
        [(1, "x", 5.0), (1, "x", 1.0), (1, "y ", 2.0), (1, "z", None)]
    )
    log_df = create_small_dataframe(spark, rows, SCHEMAS["ratings"])
    files_df = create_small_dataframe(
        spark, [("01,x,4",), ("1, y ,3",), ("1,y,2",), ("oops",)], "line string"
    )
    archive_df = create_small_dataframe(
        spark, [("1\tx:3,y:5,z:1,z:2",), ("1\tw:1,cut",)], "line string"
    )
    merged_df = write_merged_ratings(
        log_df, files_df, archive_df, f"{tmp_path}/merged"
    ).frame
    assert collect_sorted_rows(merged_df) == [
        (1, "x", 1.0, "log", 3),
        (1, "y", 3.0, "file", 2),
        (1, "y ", 2.0, "log", 1),
        (1, "z", 2.0, "archive", 1),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/merged.quarantine").select(
        "source", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("archive", "bad_entry"),
        ("file", "short"),
        ("log", "bad_rating"),
    ]
