"""Tests for partial score files, which are by far the recommender's largest output."""

import gzip
import itertools
from pathlib import Path

import pytest

from tastegraph.jobs import recommender
from tastegraph.operators.scoring import partial_scores
from tastegraph.session import TASK_ROWS_KEY, settings
from tastegraph.sources.formats import SCORES
from tastegraph.sources.text_files import read_stage
from tests.support import collect_as_dict, write_lines


def test_large_score_outputs_are_gzipped_and_complete(spark, tmp_path):
    weights = {(a, b): 1 / (7 + a + 31 * b) for a in range(30) for b in range(30)}
    ratings = {
        (user, (user + 7 * n) % 30): 1.0 + n % 2
        for user in range(300)
        for n in range(4)
    }
    weights_dir = write_lines(
        tmp_path / "weights",
        *(f"m{b}\tm{a}={value}" for (a, b), value in weights.items()),
    )
    ratings_dir = write_lines(
        tmp_path / "ratings",
        *(f"{user},m{b},{value}" for (user, b), value in ratings.items()),
    )
    partials_dir = f"{tmp_path}/partials"
    scores_dir = f"{tmp_path}/scores"
    with settings(spark, {TASK_ROWS_KEY: 30_000}):
        recommender.write_partial_scores(spark, weights_dir, ratings_dir, partials_dir)
        recommender.write_score_sums(spark, partials_dir, scores_dir)

    compressed = b"".join(
        part.read_bytes() for part in Path(partials_dir).glob("part-*")
    )
    text = gzip.decompress(compressed)
    assert text.count(b"\n") == 30 * len(ratings) and len(compressed) < len(text) / 4
    assert {part.suffix for part in Path(scores_dir).glob("part-*")} == {".gz"}
    expected = {}
    for ((user, b), rating), a in itertools.product(ratings.items(), range(30)):
        expected[user, f"m{a}"] = (
            expected.get((user, f"m{a}"), 0) + weights[a, b] * rating
        )
    assert collect_as_dict(
        read_stage(spark, scores_dir, SCORES), ("user_id", "movie_id"), "score"
    ) == pytest.approx(expected)


def test_partial_scores_for_same_movie_and_rating_are_contiguous_within_partitions(
    spark,
):
    weights = spark.range(25).selectExpr(
        "id % 5 AS movie_a", "id div 5 AS movie_b", "1 / (id + 3) AS weight"
    )
    ratings = spark.range(2000).selectExpr(
        "id div 2 AS user_id", "id % 5 AS movie_id", "double(id % 3) AS rating"
    )
    with settings(spark, {TASK_ROWS_KEY: 9_000}):
        partials = partial_scores(weights, ratings.withColumn("given", ratings.rating))
        rows = partials.selectExpr(
            "spark_partition_id()", "rated_movie_id", "given"
        ).collect()
    assert len(rows) == 10_000 and len(list(itertools.groupby(rows))) == len(set(rows))
