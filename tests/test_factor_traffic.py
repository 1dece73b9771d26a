"""Tests for broadcast and shuffle volume during matrix factorization."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tastegraph.models import factors
from tastegraph.session import BROADCAST_BYTES_KEY, settings
from tests.support import traffic, collect_sorted_rows


def make_three_ratings_per_user(spark, num_users: int, num_movies: int):
    columns = (
        "id div 3 AS user_id",
        f"string(id % {num_movies}) AS movie_id",
        "1d + pmod(hash(id), 5) AS rating",
    )
    return spark.range(3 * num_users).selectExpr(*columns)


def test_total_broadcast_size_across_iterations_stays_within_limit(spark, monkeypatch):
    vector_counts = []
    original_broadcast = broadcast

    def record_broadcast(df):
        vector_counts.append(df.count() * ("vector" in df.columns))
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    with settings(spark, {BROADCAST_BYTES_KEY: 50_000}):
        user_factors, _ = factors.factorize(
            make_three_ratings_per_user(spark, 300, 299), rank=8, sweeps=2, penalty=0.1
        )
    assert user_factors.count() == 300 and 8 * 8 * sum(vector_counts) <= 50_000


@pytest.mark.parametrize("confidence", [None, 2.0])
def test_task_local_user_factors_reduce_shuffle_with_many_users_and_few_movies(
    spark, monkeypatch, confidence
):
    def fit_and_measure_shuffle():
        with traffic(spark) as metrics:
            factor_dfs = factors.factorize(
                make_three_ratings_per_user(spark, 2000, 11), 4, 3, 0.1, confidence
            )
        return [row for df in factor_dfs for row in collect_sorted_rows(df)], metrics[
            "rows"
        ]

    actual, shuffled_rows = fit_and_measure_shuffle()
    monkeypatch.setattr(factors._RatingBlocks, "can_keep_vectors", lambda *_: False)
    expected, baseline_shuffled_rows = fit_and_measure_shuffle()
    assert [row[0] for row in actual] == [
        row[0] for row in expected
    ] and 0 < shuffled_rows < baseline_shuffled_rows / 2
    np.testing.assert_allclose(
        [row[1] for row in actual], [row[1] for row in expected], atol=1e-9
    )
