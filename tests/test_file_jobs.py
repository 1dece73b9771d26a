"""Tests for the file-based jobs and the CLI. All malformed lines and partially written files are synthetic."""

import dataclasses
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tastegraph.cli import main, get_named_queries
from tastegraph.jobs import ranking, recommender, teleporting, variants
from tastegraph.operators import cooccurrence, similarity
from tastegraph.operators.rank_steps import Damping
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.sources.formats import RANKS, SCORES
from tastegraph.sources.scratch import get_checkpoint_root
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tastegraph.sources.text_files import MalformedInputError, read_stage
from tests import samples
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_file_mtimes,
    collect_as_dict,
    read_lines_by_file,
    read_sorted_lines,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture
def rating_files(tmp_path):
    return write_lines(
        tmp_path / "ratings", *(",".join(map(str, row)) for row in samples.RATINGS)
    )


def read_saved_scores(spark, scores_dir) -> dict:
    return collect_as_dict(
        read_stage(spark, str(scores_dir), SCORES), RATING_KEY, "score"
    )


def write_ranking_input(
    tmp_path, adjacency=samples.WEB_GRAPH, start=None
) -> tuple[str, str]:
    start = start or dict.fromkeys(adjacency, 0.25)
    write_lines(
        tmp_path / "ranks0", *(f"{page}\t{rank}" for page, rank in start.items())
    )
    links_dir = write_lines(
        tmp_path / "links",
        *(f"{src}\t{','.join(dsts)}" for src, dsts in adjacency.items()),
    )
    return links_dir, f"{tmp_path}/ranks"


def read_saved_ranks(spark, ranks_dir) -> dict:
    return collect_as_dict(
        read_stage(spark, str(ranks_dir), RANKS), "page", "page_rank"
    )


def test_cli_runs_recommender_stages_individually(spark, tmp_path, rating_files):
    histories_dir, counts_dir, weights_dir, partials_dir, scores_dir = (
        f"{tmp_path}/stage{i}" for i in range(5)
    )
    main(["histories", rating_files, histories_dir])
    main(["counts", histories_dir, counts_dir, "--strict"])
    main(["weights", counts_dir, weights_dir])
    main(["partial-scores", weights_dir, rating_files, partials_dir])
    main(["sum-scores", partials_dir, scores_dir])
    assert [
        len(read_sorted_lines(stage_dir))
        for stage_dir in (histories_dir, counts_dir, weights_dir, partials_dir)
    ] == [5, 43, 43, 135]
    assert "1\t10001:5.0,10002:3.0,10003:2.5" in read_sorted_lines(histories_dir)
    assert "10001\t10007=0.25" in read_sorted_lines(weights_dir)
    assert read_saved_scores(spark, scores_dir) == pytest.approx(
        samples.SCORES, abs=1e-6
    )
    main(["top-k", scores_dir, rating_files, f"{tmp_path}/best", "--k", "1"])
    expected_top_movies = {1: "10004", 2: "10006", 3: "10006", 4: "10002", 5: "10007"}
    assert (
        collect_as_dict(spark.read.parquet(f"{tmp_path}/best"), "user_id", "movie_id")
        == expected_top_movies
    )
    with pytest.raises(SystemExit, match="already exists"):
        main(["weights", counts_dir, weights_dir])


def test_output_files_are_sorted_by_key(spark, tmp_path):
    input_dir = write_lines(tmp_path / "ratings", "10,1,1", "9,1,1", "9,10,1", "-1,1,1")
    recommender.write_histories(spark, input_dir, f"{tmp_path}/histories")
    recommender.write_counts(spark, f"{tmp_path}/histories", f"{tmp_path}/counts")
    assert read_lines_by_file(tmp_path / "histories") == [
        ["-1\t1:1.0", "9\t1:1.0,10:1.0", "10\t1:1.0"]
    ]
    assert read_lines_by_file(tmp_path / "counts") == [
        ["10:1\t1", "10:10\t1", "1:1\t3", "1:10\t1"]
    ]


def test_history_lines_are_counted_independently(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in", "1\tx:1,x:2", "1\ty:1", "1\ty:1", "2")
    recommender.write_counts(spark, input_dir, f"{tmp_path}/out")
    assert read_sorted_lines(tmp_path / "out") == ["x:x\t4", "y:y\t2"]


def test_long_history_stays_on_one_line_and_pipeline_counts_match_standalone(
    spark, tmp_path
):
    stage_dirs = recommender.StageFolders.under(str(tmp_path))
    input_dir = write_lines(tmp_path / "in", *["1,x,2", "1,x,4", "1,y,1"] * 33_334)
    reused = recommender.run_recommender(spark, input_dir, stage_dirs)
    main(["counts", stage_dirs.histories, f"{tmp_path}/alone"])
    assert len(read_sorted_lines(stage_dirs.histories)) == 1
    expected = [
        f"{pair}\t{multiplier * 33_334**2}"
        for pair, multiplier in (("x:x", 4), ("x:y", 2), ("y:x", 2), ("y:y", 1))
    ]
    assert (
        read_sorted_lines(stage_dirs.counts)
        == read_sorted_lines(tmp_path / "alone")
        == expected
    )
    assert read_saved_scores(spark, stage_dirs.scores) == {(1, "x"): 3.0, (1, "y"): 3.0}
    assert ("histories", False, 1, 7.0 * 33_334) in collect_sorted_rows(
        recommender.build_stage_report(spark, stage_dirs, reused)
    )


def test_variant_scores_selected_users_and_resumes_from_saved_stages(
    spark, tmp_path, rating_files
):
    output_dir = tmp_path / "out"
    options = ["--similarity", "cooccurrence", "--user", "1", "--user", "99"]
    main(["recommend-by", rating_files, str(output_dir), *options])
    expected_scores = dict(
        zip(samples.SCORES, [3.595238, 3.5, 3.529412, 3.611111, 3.65, 3.55, 3.875])
    )
    assert "1\t3.5" in read_sorted_lines(output_dir / "means")

    completed_mtimes = get_file_mtimes(output_dir / "weights") | get_file_mtimes(
        output_dir / "means"
    )
    (output_dir / "scores" / "_SUCCESS").unlink()
    main(["recommend-by", rating_files, str(output_dir), *options])
    assert (
        get_file_mtimes(output_dir / "weights") | get_file_mtimes(output_dir / "means")
        == completed_mtimes
    )
    assert read_saved_scores(spark, output_dir / "scores") == pytest.approx(
        expected_scores, abs=1e-6
    )
    with pytest.raises(SystemExit, match="was begun with"):
        main(["recommend-by", rating_files, str(output_dir), *options[:-2]])


def test_zero_fill_cooccurrence_variant_matches_base_recommender_and_feeds_top_k(
    spark, tmp_path, rating_files
):
    main(
        [
            "recommend-by",
            rating_files,
            f"{tmp_path}/out",
            "--similarity",
            "cooccurrence",
            "--fill",
            "zero",
        ]
    )
    assert read_saved_scores(spark, tmp_path / "out/scores") == pytest.approx(
        samples.SCORES, abs=1e-6
    )
    main(
        [
            "top-k",
            f"{tmp_path}/out/scores",
            rating_files,
            f"{tmp_path}/best",
            "--k",
            "1",
            "--user",
            "4",
        ]
    )
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/best"), "user_id", "movie_id"
    ) == {4: "10002"}


@pytest.mark.parametrize(
    "choice",
    [[], ["--similarity", "cooccurrence", "--fill", "zero"]],
    ids=["cosine", "counts"],
)
def test_single_user_recommendations_match_staged_job_without_building_weights(
    spark, tmp_path, monkeypatch, choice
):
    lines = [",".join(map(str, row)) for row in samples.make_skewed_ratings(seed=4)]
    input_dir = write_lines(tmp_path / "ratings", *lines, *lines[::7], "no rating")
    output_dir = f"{tmp_path}/offers"
    main(["recommend-by", input_dir, f"{tmp_path}/staged", "--user", "7", *choice])
    main(
        [
            "top-k",
            f"{tmp_path}/staged/scores",
            input_dir,
            f"{tmp_path}/best",
            "--k",
            "200",
        ]
    )
    for module in (cooccurrence, similarity):
        monkeypatch.setattr(module, "item_pairs", None)
    main(["offer", input_dir, output_dir, "--user", "7", "--k", "200", *choice])
    assert_same_rows(
        spark.read.parquet(output_dir), spark.read.parquet(f"{tmp_path}/best")
    )
    assert spark.read.parquet(f"{output_dir}.quarantine").count() == 1
    with pytest.raises(SystemExit, match="already exists"):
        main(["offer", input_dir, output_dir, "--user", "7"])


def test_full_pipeline_can_save_partial_scores(spark, tmp_path, rating_files):
    stage_dirs = dataclasses.replace(
        recommender.StageFolders.under(str(tmp_path)), partials=f"{tmp_path}/partials"
    )
    main(
        [
            "recommend",
            rating_files,
            stage_dirs.histories,
            stage_dirs.counts,
            stage_dirs.weights,
            stage_dirs.scores,
            "--partials",
            stage_dirs.partials,
        ]
    )
    assert len(read_sorted_lines(stage_dirs.partials)) == 135
    assert read_saved_scores(spark, stage_dirs.scores) == pytest.approx(
        samples.SCORES, abs=1e-6
    )


def test_failed_stage_aborts_job_and_rerun_resumes(
    spark, tmp_path, rating_files, monkeypatch
):
    stage_dirs = recommender.StageFolders.under(str(tmp_path))

    def fail_after_partial_write(*_):
        write_lines(tmp_path / "weights", "10001\t100", name="part-00000")
        raise OSError("disk gone")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk gone"):
        patched.setattr(recommender, "write_weights", fail_after_partial_write)
        recommender.run_recommender(spark, rating_files, stage_dirs)
    assert not (tmp_path / "scores").exists()

    completed_mtimes = get_file_mtimes(stage_dirs.histories) | get_file_mtimes(
        stage_dirs.counts
    )
    reused = recommender.run_recommender(
        spark, f"{tmp_path}/no-longer-there", stage_dirs
    )
    assert (
        get_file_mtimes(stage_dirs.histories) | get_file_mtimes(stage_dirs.counts)
        == completed_mtimes
    )
    assert [
        read_sorted_lines(incomplete_dir)
        for incomplete_dir in tmp_path.glob("weights.incomplete-*")
    ] == [["10001\t100"]]
    assert read_saved_scores(spark, stage_dirs.scores) == pytest.approx(
        samples.SCORES, abs=1e-6
    )
    assert collect_sorted_rows(
        recommender.build_stage_report(spark, stage_dirs, reused)
    ) == [
        ("counts", True, 43, 93),
        ("histories", True, 5, 74.5),
        ("scores", False, 35, pytest.approx(sum(samples.SCORES.values()))),
        ("weights", False, 43, pytest.approx(7)),
    ]


def test_directory_with_unrelated_files_is_not_treated_as_stage_output(
    spark, tmp_path, rating_files
):
    write_lines(tmp_path / "histories", "precious", name="notes.txt")
    with pytest.raises(FileExistsError):
        recommender.run_recommender(
            spark, rating_files, recommender.StageFolders.under(str(tmp_path))
        )
    assert (tmp_path / "histories" / "notes.txt").exists()


def test_strict_mode_fails_on_malformed_line(spark, tmp_path):
    stage_dirs = recommender.StageFolders.under(str(tmp_path))
    with pytest.raises(MalformedInputError):
        recommender.run_recommender(
            spark, write_lines(tmp_path / "in", "1,x,4", "1,x"), stage_dirs, strict=True
        )
    with pytest.raises(MalformedInputError):
        ranking.run_pagerank(
            spark,
            *write_ranking_input(tmp_path, start={"a": "1/4"}),
            1,
            None,
            strict=True,
        )
    with pytest.raises(MalformedInputError):
        variants.run_variant(
            spark, f"{tmp_path}/in", f"{tmp_path}/variant", strict=True
        )
    with pytest.raises(MalformedInputError):
        teleporting.run_teleporting(
            spark,
            *write_ranking_input(tmp_path / "teleport", start={"a": "1/4"}),
            strict=True,
        )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            [],
            {
                1: (0.375, 0.2083),
                2: (0.3125, 0.2292),
                3: (0.3438, 0.2188),
                5: (0.336, 0.2214),
                10: (0.3333, 0.2223),
            },
        ),
        (
            ["--beta", "0.2"],
            {
                1: (0.35, 0.2167),
                2: (0.33, 0.2234),
                3: (0.3341, 0.222),
                10: (0.3333, 0.2222),
            },
        ),
        (
            ["--beta", "0.2", "--single-precision"],
            {1: (0.35, 0.2167), 5: (0.3334, 0.2222)},
        ),
    ],
)
def test_saved_rank_vectors_match_worked_example(spark, tmp_path, options, expected):
    links_dir, prefix = write_ranking_input(tmp_path)
    main(["pagerank", links_dir, prefix, str(max(expected)), *options])
    for step, (rank_a, other_rank) in expected.items():
        assert read_saved_ranks(spark, f"{prefix}{step}") == {
            "a": rank_a,
            **dict.fromkeys("bcd", other_rank),
        }


@pytest.mark.parametrize(
    ("web", "start", "plain", "damped"),
    [
        (
            samples.WEB_GRAPH | {"c": ""},
            None,
            [0.125, 0.2083, 0.2083, 0.2083],
            [0.15, 0.2167, 0.2167, 0.2167],
        ),
        (
            samples.WEB_GRAPH | {"c": "c"},
            None,
            [0.125, 0.2083, 0.4583, 0.2083],
            [0.15, 0.2167, 0.4167, 0.2167],
        ),
        (
            {"a": "b", "b": "c", "c": "b"},
            {"a": 0.5, "b": 0.25, "c": 0.25},
            [None, 0.75, 0.25],
            [0.1, 0.65, 0.25],
        ),
        (
            samples.WEB_GRAPH,
            {"a": 1},
            [0.0, 0.3333, 0.3333, 0.3333],
            [0.2, 0.2667, 0.2667, 0.2667],
        ),
        (
            {"a": "bbc", "b": "a", "c": "a"},
            {"a": 0.6, "b": 0.2, "c": 0.2},
            [0.4, 0.4, 0.2],
            [0.44, 0.36, 0.2],
        ),
    ],
    ids=["dead end", "trap", "no in-links", "unranked sources", "repeated link"],
)
def test_single_pagerank_iteration_on_edge_case_graphs(
    spark, tmp_path, web, start, plain, damped
):
    for name, damping, expected_ranks in (
        ("plain", None, plain),
        ("damped", Damping(), damped),
    ):
        links_dir, prefix = write_ranking_input(tmp_path / name, web, start)
        ranking.run_pagerank(spark, links_dir, prefix, 1, damping)
        assert read_saved_ranks(spark, f"{prefix}1") == {
            page: rank for page, rank in zip(web, expected_ranks) if rank is not None
        }


def test_contribution_and_sum_stages_run_standalone(spark, tmp_path):
    links_dir, _ = write_ranking_input(tmp_path)
    initial_ranks_dir, contributions_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("start", "sent", "summed")
    )
    main(["uniform-ranks", links_dir, initial_ranks_dir])
    main(
        [
            "contributions",
            links_dir,
            initial_ranks_dir,
            contributions_dir,
            "--beta",
            "0.2",
        ]
    )
    main(
        [
            "sum-ranks",
            contributions_dir,
            output_dir,
            "--ranks-dir",
            initial_ranks_dir,
            "--beta",
            "0.2",
        ]
    )
    assert len(read_sorted_lines(contributions_dir)) == 8
    assert read_sorted_lines(output_dir) == [
        "a\t0.35",
        "b\t0.2167",
        "c\t0.2167",
        "d\t0.2167",
    ]


def test_interrupted_pagerank_resumes_from_last_complete_iteration(spark, tmp_path):
    links_dir, baseline_prefix = write_ranking_input(tmp_path / "unbroken")
    ranking.run_pagerank(spark, links_dir, baseline_prefix, 4, Damping(), digits=None)

    links_dir, prefix = write_ranking_input(tmp_path)
    options = {
        "damping": Damping(),
        "contribution_prefix": f"{tmp_path}/sent",
        "digits": None,
    }
    ranking.run_pagerank(spark, links_dir, prefix, 2, **options)
    write_lines(tmp_path / "ranks3", "a\t99", name="part-00000")
    completed_mtimes = get_file_mtimes(f"{prefix}1") | get_file_mtimes(f"{prefix}2")
    assert ranking.run_pagerank(spark, links_dir, prefix, 4, **options) == 2
    assert (
        get_file_mtimes(f"{prefix}1") | get_file_mtimes(f"{prefix}2")
        == completed_mtimes
    )
    assert read_saved_ranks(spark, f"{prefix}4") == pytest.approx(
        read_saved_ranks(spark, f"{baseline_prefix}4"), rel=1e-12
    )
    assert [len(read_sorted_lines(f"{tmp_path}/sent{step}")) for step in range(4)] == [
        8
    ] * 4

    all_mtimes = get_file_mtimes(tmp_path)
    assert ranking.run_pagerank(spark, links_dir, prefix, 4, **options) == 4
    with pytest.raises(ValueError, match="was begun with"):
        ranking.run_pagerank(spark, links_dir, prefix, 5, Damping(0.3), digits=None)
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_rank_mass_lost_to_rounding_is_logged(spark, tmp_path, caplog):
    ranking.run_pagerank(
        spark,
        *write_ranking_input(tmp_path, start=dict.fromkeys(samples.WEB_GRAPH, 0.00001)),
        1,
    )
    assert "rounding to 4 decimals changes 100% of all rank" in caplog.text


def test_teleport_pagerank_converges_to_same_result_when_resumed(spark, tmp_path):
    adjacency = samples.WEB_GRAPH | {"c": ""}
    initial_ranks = dict.fromkeys("abcd", 2) | {"unknown": 5, "bad": "?"}
    baseline = teleporting.run_teleporting(
        spark, *write_ranking_input(tmp_path / "unbroken", adjacency, initial_ranks)
    )
    links_dir, prefix = write_ranking_input(tmp_path, adjacency, initial_ranks)
    main(["teleport", links_dir, prefix, "--steps", "2", "--beta", "0.2"])
    write_lines(tmp_path / "ranks3", "a\t99", name="part-00000")
    for _ in range(2):
        assert teleporting.run_teleporting(spark, links_dir, prefix) == pytest.approx(
            baseline
        )
    assert (
        baseline.converged
        and not (tmp_path / f"ranks{baseline.iterations + 1}").exists()
    )
    fixed_point = {"a": 15 / 72, **dict.fromkeys("bcd", 19 / 72)}
    assert read_saved_ranks(spark, f"{prefix}{baseline.iterations}") == pytest.approx(
        fixed_point, abs=1e-5
    )

    main(["audit", links_dir, f"{prefix}0", f"{tmp_path}/alone"])
    for audit_dir in (f"{prefix}-audit", f"{tmp_path}/alone"):
        assert collect_sorted_rows(spark.read.parquet(audit_dir)) == [
            ("unknown", "unknown_page", 0, 1)
        ]
        assert collect_sorted_rows(spark.read.parquet(f"{audit_dir}.quarantine")) == [
            ("bad\t?", "bad_rank")
        ]


def test_table_queries_accept_user_steps_and_beta_options_and_clean_up_checkpoints(
    spark, tmp_path
):
    tables = {
        "ratings": samples.make_rating_log_rows(samples.RATINGS),
        "links": [(*link, None) for link in samples.to_edge_list(samples.WEB_GRAPH)],
        "start_ranks": [(page, 0.25) for page in samples.WEB_GRAPH],
        "rating_lines": [(1, "1,x,4")],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    checkpoint_root = Path(urlparse(get_checkpoint_root(spark)).path)
    existing_checkpoints = set(checkpoint_root.iterdir())

    def run_query(name: str, *options: str) -> list[tuple]:
        main(["query", name, str(tmp_path), f"{tmp_path}/{name}", *options])
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}/result"))

    assert run_query("pagerank_damped", "--steps", "1", "--beta", "0.5")[0] == (
        "a",
        pytest.approx(0.3125),
    )
    assert [row[:3] for row in run_query("recommend_top_k", "--user", "5")] == [
        (5, 1, "10007")
    ]
    assert [row[-1] for row in run_query("fill_ratings", "--user", "1")] == [
        5.0,
        3.0,
        2.5,
        *[3.5] * 4,
    ]
    assert run_query("mean_filled_scores", "--user", "1")[6:] == [
        (1, "10007", pytest.approx(3.875))
    ]
    assert len(run_query("read_ratings")) == 1
    assert set(checkpoint_root.iterdir()) <= existing_checkpoints


@pytest.mark.parametrize("beta", ["-0.1", "1.5", "nan"])
def test_beta_must_be_a_probability(beta):
    with pytest.raises(SystemExit, match="between 0 and 1"):
        main(["pagerank", "links", "ranks", "3", f"--beta={beta}"])


def test_cli_lists_and_runs_named_queries(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    main(
        ["query", "recommend_top_k", get_data_dir("sf0.001"), str(tmp_path), "--k", "2"]
    )
    result = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))
    assert {position for _, position, _, _ in result} == {1, 2}
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/recommendations")) == result
    )
    with pytest.raises(SystemExit, match="does not take: k"):
        main(
            [
                "query",
                "graph_hazards",
                get_data_dir("sf0.001"),
                str(tmp_path),
                "--k",
                "2",
            ]
        )
