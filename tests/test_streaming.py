"""Streaming tests. Recovery cases fail a query between the sink commit and the checkpoint commit, then restart it."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastegraph.cli import main
from tastegraph.incremental.activity import MovieActivity
from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.crawl import (
    AdjacencyTable,
    RankedCrawl,
    compute_transition_probabilities,
)
from tastegraph.incremental.ratings import UserHistories
from tastegraph.plans import streams
from tastegraph.session import settings
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tastegraph.streaming import crawl, ratings, requests
from tastegraph.streaming.batches import await_all
from tests import samples
from tests.samples import timestamp_at_day, make_rating_log_rows
from tests.support import collect_as_dict, collect_sorted_rows, write_lines


class FileStreamSource:
    """A streaming source that reads one table's Parquet batches from a landing directory."""

    def __init__(self, spark, tmp_path, table: str):
        self.folder = tmp_path / "landing"
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.checkpoint = str(tmp_path / "checkpoint")
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def land(self, rows: list[tuple]) -> None:
        batch = create_small_dataframe(
            self.stream.sparkSession, rows, self.schema
        ).toArrow()
        staging_path = self.folder / "_unfinished"
        pq.write_table(batch, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run(start) -> None:
    queries = start()
    await_all(*(queries if isinstance(queries, tuple) else [queries]))


def run_until_first_commit(table, start) -> None:
    """Run a streaming query and inject a failure right after its first commit to the table."""
    original_commit = table.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        monkeypatch.setattr(table, "commit", commit_and_fail)
        run(start)


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    landing_dir = write_lines(
        tmp_path / "landing", "1,x,4", "1,x,4", "oops", name="first"
    )

    def start():
        lines = spark.readStream.text(landing_dir)
        return ratings.ingest_rating_files(
            lines, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        )

    run(start)
    for commit_file in tmp_path.glob("checkpoint/*/commits/*"):
        commit_file.unlink()
    write_lines(tmp_path / "landing", "02,y,1", "", name="second")
    run(start)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table")) == [
        (1, "x", 4.0),
        (1, "x", 4.0),
        (2, "y", 1.0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table.quarantine")) == [
        ("", "short"),
        ("oops", "short"),
    ]


def test_histories_keep_latest_rating_with_out_of_order_input(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    histories = UserHistories(spark, f"{tmp_path}/histories")
    rows = make_rating_log_rows(
        [(1, "b", 1.0), (1, "b", 5.0), (2, "a", 2.0), (1, "a", 3.0), (1, "b", None)]
    )
    source.land(rows[1:3])
    run_until_first_commit(
        histories.table,
        lambda: ratings.maintain_histories(source.stream, histories, source.checkpoint),
    )
    source.land([rows[0], *rows[3:]])
    run(lambda: ratings.maintain_histories(source.stream, histories, source.checkpoint))
    assert collect_sorted_rows(histories.read()) == [
        (
            1,
            [{"movie_id": "a", "rating": 3.0}, {"movie_id": "b", "rating": 5.0}],
            2,
            4.0,
        ),
        (2, [{"movie_id": "a", "rating": 2.0}], 1, 2.0),
    ]


def test_pairs_are_counted_exactly_once_even_with_new_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    model = CooccurrenceCounts(spark, f"{tmp_path}/model")
    source.land(make_rating_log_rows([(1, "a", 1.0), (2, "a", 1.0)]))
    run_until_first_commit(
        model.counts,
        lambda: ratings.maintain_cooccurrence(source.stream, model, source.checkpoint),
    )
    source.land(make_rating_log_rows([(1, "a", 2.0), (1, "b", 2.0)], first_id=3))
    run(lambda: ratings.maintain_cooccurrence(source.stream, model, source.checkpoint))
    assert collect_sorted_rows(model.counts.read()) == [
        ("a", "a", 2),
        ("a", "b", 1),
        ("b", "a", 1),
        ("b", "b", 1),
    ]
    source.land(make_rating_log_rows([(2, "b", 2.0)], first_id=5))
    run(
        lambda: ratings.maintain_cooccurrence(
            source.stream, model, f"{tmp_path}/new-checkpoint"
        )
    )
    assert [count for _, _, count in collect_sorted_rows(model.counts.read())] == [
        2,
        2,
        2,
        2,
    ]


def test_counts_survive_restarts_when_long_histories_are_offloaded_from_state(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "ratings")
    model = CooccurrenceCounts(spark, f"{tmp_path}/model")
    rng, interactions = random.Random(1), set()

    def start():
        return ratings.maintain_cooccurrence(
            source.stream, model, source.checkpoint, state_movies=4
        )

    for failing_table in (model.counts, model.histories, None):
        batch = [
            (int(12 ** rng.random()), f"m{rng.randrange(15)}", 1.0) for _ in range(25)
        ]
        interactions |= {row[:2] for row in batch}
        source.land(make_rating_log_rows(batch))
        run_until_first_commit(failing_table, start) if failing_table else run(start)
    expected = Counter(
        (a, b)
        for user, a in interactions
        for other_user, b in interactions
        if user == other_user
    )
    assert (
        collect_as_dict(model.counts.read(), ["movie_a", "movie_b"], "pair_count")
        == expected
    )


def test_micro_batch_reads_state_only_for_its_users(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "ratings")
    model = CooccurrenceCounts(spark, f"{tmp_path}/model")
    monkeypatch.setattr(model.histories, "read", None)
    for users, movie in ((range(4000), "a"), (range(0, 4000, 20), "b")):
        source.land(make_rating_log_rows([(user, movie, 1.0) for user in users]))
        await_all(
            query := ratings.maintain_cooccurrence(
                source.stream, model, source.checkpoint
            )
        )
    [state_metrics] = query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (
        4000,
        200,
    )
    assert state_metrics["customMetrics"]["rocksdbGetCount"] <= 3 * 200
    assert collect_sorted_rows(model.counts.read()) == [
        ("a", "a", 4000),
        ("a", "b", 200),
        ("b", "a", 200),
        ("b", "b", 200),
    ]


def test_lookup_for_few_users_scans_small_fraction_of_stored_ratings(spark, tmp_path):
    log = spark.range(10**6).selectExpr(
        "id % 200000 AS user_id", "string(id div 200000) AS movie_id", "1D AS rating"
    )
    requests.ServingModel.build(log).save(f"{tmp_path}/model")
    model = requests.ServingModel.load(spark, f"{tmp_path}/model")
    user_ratings = model.ratings_around(spark.range(0, 200_000, 1000).toDF("user_id"))
    assert len(user_ratings.collect()) == 1000
    scan = user_ratings._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.12 * 10**6


def test_activity_deduplicates_ratings_and_quarantines_late_rows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    activity = MovieActivity(spark, f"{tmp_path}/activity")

    def start():
        return ratings.maintain_movie_activity(
            source.stream, activity, f"{tmp_path}/late", source.checkpoint
        )

    at_lateness_limit = (1, 1, "x", 2.0, timestamp_at_day(0.75), timestamp_at_day(1.75))
    future_dated = (2, 1, "x", 1.0, timestamp_at_day(300), timestamp_at_day(2))
    source.land(
        [
            at_lateness_limit,
            future_dated,
            (3, 1, "x", 1.0, timestamp_at_day(0), timestamp_at_day(1.01)),
        ]
    )
    run_until_first_commit(activity.counted, start)
    source.land(
        [
            at_lateness_limit,
            (4, 1, "x", 5.0, timestamp_at_day(0.1), timestamp_at_day(0.1)),
            (5, 1, "x", 5.0, None, timestamp_at_day(0)),
        ]
    )
    run(start)
    assert collect_sorted_rows(activity.days.read()) == [
        (timestamp_at_day(0).date(), "x", 2, 3.5),
        (timestamp_at_day(300).date(), "x", 1, 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/late").select("rating_id")
    ) == [(3,)]


def test_each_request_is_served_exactly_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "rec_requests")
    table = requests.open_responses_table(spark, f"{tmp_path}/answers")
    requests.ServingModel.build(
        create_small_dataframe(spark, samples.RATINGS, samples.RATINGS_SCHEMA)
    ).save(f"{tmp_path}/model")
    model = requests.ServingModel.load(spark, f"{tmp_path}/model")
    source.land(
        [
            (1, 1, None, timestamp_at_day(0)),
            (2, 1, 1, timestamp_at_day(0)),
            (3, None, 3, timestamp_at_day(0)),
        ]
    )
    run_until_first_commit(
        table,
        lambda: requests.serve_requests(source.stream, model, table, source.checkpoint),
    )
    source.land(
        [
            (1, 1, None, timestamp_at_day(0)),
            (4, 5, 1000, timestamp_at_day(0)),
            (5, 5, -1, timestamp_at_day(0)),
            (6, 99, 3, timestamp_at_day(0)),
        ]
    )
    run(lambda: requests.serve_requests(source.stream, model, table, source.checkpoint))
    expected = {
        1: ["10004", "10006", "10005"],
        2: ["10004"],
        3: [],
        4: ["10007"],
        5: [],
        6: [],
    }
    assert collect_as_dict(table.read(), "request_id", "movie_ids") == expected


def test_hazard_flags_are_cleared_by_later_links(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "links")
    table = crawl.open_hazards_table(spark, f"{tmp_path}/pages")
    source.land(
        [
            ("a", "b", timestamp_at_day(5)),
            ("t", "t", None),
            ("t", "t", None),
            ("a", "", timestamp_at_day(0)),
        ]
    )
    run_until_first_commit(
        table, lambda: crawl.maintain_hazards(source.stream, table, source.checkpoint)
    )
    assert collect_as_dict(table.read(), "page", "state") == {
        "a": "ok",
        "b": "dead_end",
        "t": "self_trap",
    }
    source.land(
        [
            ("a", "b", timestamp_at_day(2)),
            ("b", "b", timestamp_at_day(9)),
            ("t", "a", None),
        ]
    )
    run(lambda: crawl.maintain_hazards(source.stream, table, source.checkpoint))
    expected = [
        ("a", 1, 1, 0, "ok", timestamp_at_day(2)),
        ("b", 1, 2, 1, "self_trap", timestamp_at_day(2)),
        ("t", 2, 1, 1, "ok", None),
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_removed_links_are_dropped_from_transition_probabilities(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "recrawls")
    adjacency = AdjacencyTable(spark, f"{tmp_path}/adjacency")
    source.land(
        [
            (1, "a", timestamp_at_day(5), ["b", "c", "b", None]),
            (2, "b", timestamp_at_day(5), ["a"]),
        ]
    )
    run_until_first_commit(
        adjacency.table,
        lambda: crawl.merge_fetch_stream(source.stream, adjacency, source.checkpoint),
    )
    source.land(
        [(3, "a", timestamp_at_day(4), ["stale"]), (4, "b", timestamp_at_day(6), [])]
    )
    run(lambda: crawl.merge_fetch_stream(source.stream, adjacency, source.checkpoint))
    assert collect_sorted_rows(compute_transition_probabilities(adjacency.read())) == [
        ("a", "b", 2 / 3, 1),
        ("a", "c", 1 / 3, 1),
    ]


def test_full_rank_vector_is_published_for_every_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "recrawls")
    graph = RankedCrawl(spark, f"{tmp_path}/graph")
    graph.load_crawl(
        create_small_dataframe(
            spark,
            samples.to_edge_list(samples.WEB_GRAPH | {"c": "e"}),
            samples.LINKS_SCHEMA,
        )
    )
    source.land([(1, "c", timestamp_at_day(1), ["c"])])
    run_until_first_commit(
        graph.fetches.table,
        lambda: crawl.merge_fetch_stream(source.stream, graph, source.checkpoint),
    )
    source.land([(2, "c", timestamp_at_day(2), [])])
    run(lambda: crawl.merge_fetch_stream(source.stream, graph, source.checkpoint))
    previous_ranks = graph.ranks.read(before=graph.ranks.batches()[-1])
    published = {(15, 19, 95, 19): previous_ranks, (15, 19, 19, 19): graph.ranks.read()}
    for weights, vector in published.items():
        expected = {
            page: weight / sum(weights) for page, weight in zip("abcd", weights)
        }
        assert collect_as_dict(vector, "page", "page_rank") == pytest.approx(
            expected, abs=0.0005
        )


def test_crawl_without_fetches_is_still_ranked(spark, tmp_path):
    tables = {"links": [("a", "b", None), ("b", "a", None)], "recrawls": []}
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    ranks = collect_as_dict(
        streams.stream_rank_refresh(spark, str(tmp_path)), "page", "page_rank"
    )
    assert ranks == pytest.approx({"a": 0.5, "b": 0.5})


def test_cli_follow_ingests_landing_directory_incrementally_across_runs(
    spark, tmp_path
):
    for name, line in (("first", "1,x,4"), ("second", "2,y,1")):
        landing_dir = write_lines(tmp_path / "landing", line, name=name)
        main(
            [
                "follow",
                "stream_rating_files",
                str(tmp_path),
                landing_dir,
                f"{tmp_path}/out",
            ]
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/ratings")) == [
        (1, "x", 4.0),
        (2, "y", 1.0),
    ]
    with pytest.raises(SystemExit, match="does not take: expire"):
        main(
            [
                "follow",
                "stream_rating_files",
                str(tmp_path),
                landing_dir,
                f"{tmp_path}/out",
                "--expire",
            ]
        )


def test_query_with_trigger_interval_keeps_running(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "recrawls")
    adjacency = AdjacencyTable(spark, f"{tmp_path}/adjacency")
    query = crawl.merge_fetch_stream(
        source.stream, adjacency, source.checkpoint, interval="100 milliseconds"
    )
    try:
        for batch_index, dst in enumerate("bc"):
            source.land([(batch_index, "a", timestamp_at_day(batch_index), [dst])])
            while len(adjacency.table.batches()) <= batch_index:
                query.processAllAvailable()
            assert collect_as_dict(adjacency.read(), "page", "dsts") == {"a": [dst]}
    finally:
        query.stop()
