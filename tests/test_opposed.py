"""Test finding pairs with non-positive cosine similarity and excluding them from scores, using synthetic ratings."""

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tastegraph.operators import opposed, similarity
from tastegraph.operators.co_raters import choose_cosine_scorer
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.sources.scratch import Stored, materialize
from tastegraph.sources.tables import create_small_dataframe
from tests import samples
from tests.samples import RATINGS_SCHEMA
from tests.support import assert_same_rows, collect_as_dict

# These two movies share raters but have a cosine similarity of exactly 0.
CANCELLING_RATINGS = [
    (900, "x", 1.5),
    (900, "y", 3.0),
    (901, "x", -1.0),
    (901, "y", 4.5),
    (902, "x", 2.0),
]


def make_normalized_ratings(spark, rows: list[tuple]) -> Stored:
    squared_norms = defaultdict(float)
    for _, movie, rating in rows:
        squared_norms[movie] += rating**2
    normalized_rows = [
        (user, movie, rating, rating / math.sqrt(squared_norms[movie]))
        for user, movie, rating in rows
        if rating
    ]
    return materialize(
        create_small_dataframe(spark, normalized_rows, f"{RATINGS_SCHEMA}, unit double")
    )


def reference_pair_similarities(rows: list[tuple]) -> dict[tuple, tuple[int, float]]:
    vectors, nonpositive_pairs = defaultdict(dict), {}
    for user, movie, rating in rows:
        vectors[movie][user] = rating
    for (movie_a, vector_a), (movie_b, vector_b) in itertools.permutations(
        vectors.items(), 2
    ):
        products = [
            vector_a[user] * vector_b[user] for user in vector_a.keys() & vector_b
        ]
        if products and sum(products) <= 0:
            nonpositive_pairs[movie_a, movie_b] = len(products), sum(
                products
            ) / math.hypot(*vector_a.values()) / math.hypot(*vector_b.values())
    return nonpositive_pairs


def test_search_prunes_most_pairs_early_and_returns_exact_nonpositive_similarities(
    spark, monkeypatch
):
    rng = random.Random(1)
    iteration_costs = []
    original_agreeing_terms = opposed.agreeing_terms
    rating_keys = [
        (user, f"m{movie}")
        for user in range(600)
        for movie in rng.sample(range(30), 20)
    ]
    rows = [
        (*key, -1.0 if rng.random() < (0.9 if key[1] == "m0" else 0.01) else 4.0)
        for key in rating_keys
    ] + CANCELLING_RATINGS

    def agreeing_terms_spy(pairs, *args):
        iteration_costs.append(pairs.totals["wave"])
        return original_agreeing_terms(pairs, *args)

    monkeypatch.setattr(opposed, "agreeing_terms", agreeing_terms_spy)
    actual = opposed.find_nonpositive_pairs(
        make_normalized_ratings(spark, rows), math.inf
    ).frame.toArrow()
    expected = reference_pair_similarities(rows)
    assert collect_as_dict(actual, PAIR_KEY, "co_raters") == {
        pair: co_raters for pair, (co_raters, _) in expected.items()
    }
    assert collect_as_dict(actual, PAIR_KEY, "similarity") == pytest.approx(
        {pair: cosine for pair, (_, cosine) in expected.items()}
    )
    assert (
        expected["x", "y"] == (2, 0)
        and len(iteration_costs) == 3
        and sum(iteration_costs) < 600 * 20**2 / 8
    )


def test_search_stops_before_exceeding_budget(spark):
    normalized_ratings = make_normalized_ratings(spark, CANCELLING_RATINGS)
    assert [
        bool(opposed.find_nonpositive_pairs(normalized_ratings, budget))
        for budget in (0, 2, 3)
    ] == [False, False, True]


def test_scoring_few_users_matches_cosine_model_without_building_item_pairs(
    spark, either_way, monkeypatch
):
    rows = [
        *samples.make_skewed_ratings(seed=4),
        *CANCELLING_RATINGS,
        (902, "only zeros", 0.0),
    ]
    ratings = materialize(create_small_dataframe(spark, rows, RATINGS_SCHEMA))
    target_ratings = materialize(ratings.frame.filter("user_id IN (7, 9, 902)"))
    fill_value = col("user_id") % 3
    expected = (
        similarity.cosine_scorer(similarity.item_cosine(ratings))
        .scores(target_ratings, fill_value)
        .toArrow()
    )
    monkeypatch.setattr(similarity, "item_pairs", None)
    assert_same_rows(
        choose_cosine_scorer(ratings, target_ratings).scores(
            target_ratings, fill_value
        ),
        expected,
    )
    assert "y" not in expected["movie_id"].to_pylist()
