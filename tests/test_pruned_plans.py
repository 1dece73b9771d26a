"""Tests that pruned plans return the same results as full plans while producing fewer intermediate rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode

from tastegraph.operators import (
    close_movies,
    cooccurrence,
    filling,
    recommend,
    tiers,
    walks,
)
from tastegraph.operators.co_raters import CoRaterScorer, choose_cooccurrence_scorer
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.scoring import Scorer
from tastegraph.operators.similarity import item_cosine
from tastegraph.plans import inputs
from tastegraph.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, settings
from tastegraph.sources.scratch import materialize
from tastegraph.sources.tables import create_small_dataframe
from tests import samples
from tests.samples import RATINGS_SCHEMA
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_data_dir,
    collect_as_dict,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {BROADCAST_BYTES_KEY: 0}


@pytest.fixture(scope="module")
def sample(spark):
    return inputs.ratings(spark, get_data_dir("sf0.01"))


@pytest.mark.parametrize(
    "operator",
    [
        lambda ratings, users: recommend.item_cf_scores(
            ratings.union(ratings.filter("rating > 3")), users=users
        ),
        lambda ratings, users: recommend.recommend_top_k(
            ratings, mean_fill=True, users=users
        ),
        filling.mean_filled_scores,
        lambda ratings, users: recommend.cosine_recommendations(
            ratings.filter("rating >= 0"), users=users
        ),
        lambda ratings, users: recommend.random_walk_recommendations(
            ratings, users=users
        ),
    ],
    ids=[
        "scores with repeats",
        "mean-filled lists",
        "dense scores",
        "cosine lists",
        "walks",
    ],
)
def test_small_user_subset_matches_full_plan_without_item_pairs(
    spark, monkeypatch, operator
):
    ratings = create_small_dataframe(
        spark,
        [*samples.make_skewed_ratings(seed=4), (500, "apart", 2.0)],
        RATINGS_SCHEMA,
    )
    expected = operator(ratings, None).filter("user_id IN (0, 7, 500)").toArrow()
    monkeypatch.setattr(cooccurrence, "item_pairs", None)
    users = create_small_dataframe(
        spark, [(0,), (7,), (500,), (999,)], "user_id bigint"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(operator(ratings, users), expected)


def test_random_walk_for_large_user_subset_uses_item_model(spark, monkeypatch):
    ratings = create_small_dataframe(
        spark, samples.make_skewed_ratings(seed=4), RATINGS_SCHEMA
    )
    expected = (
        recommend.random_walk_recommendations(ratings).filter("user_id > 9").toArrow()
    )
    monkeypatch.setattr(CoRaterScorer, "walk", None)
    assert_same_rows(
        recommend.random_walk_recommendations(
            ratings, users=ratings.filter("user_id > 9")
        ),
        expected,
    )


def test_small_user_subset_treats_negative_cosines_as_zero(spark):
    rows = [
        (1, "a", 4.0),
        (2, "a", 3.0),
        (2, "liked", 5.0),
        (3, "a", 2.0),
        (3, "disliked", -1.0),
    ]
    ratings = create_small_dataframe(spark, rows, RATINGS_SCHEMA)
    users = create_small_dataframe(spark, [(1,)], "user_id bigint")
    assert collect_as_dict(
        recommend.cosine_recommendations(ratings, users=users), "position", "movie_id"
    ) == {1: "liked"}


def test_small_user_subset_gets_same_explanations_from_few_weights(spark, monkeypatch):
    ratings = create_small_dataframe(
        spark,
        [*samples.make_skewed_ratings(seed=4), (500, "apart", 2.0)],
        RATINGS_SCHEMA,
    )
    expected = (
        recommend.explain_recommendations(ratings).filter("user_id IN (7, 9)").toArrow()
    )
    full_count = cooccurrence.cooccurrence(ratings).count()
    weight_counts = []
    original_weights_between = CoRaterScorer.weights_between

    def spy_weights_between(self, recommended, rated):
        weight_counts.append(
            (weights := original_weights_between(self, recommended, rated)).count()
        )
        return weights

    monkeypatch.setattr(CoRaterScorer, "weights_between", spy_weights_between)
    monkeypatch.setattr(cooccurrence, "item_pairs", None)
    users = create_small_dataframe(
        spark, [(7,), (9,), (500,), (999,)], "user_id bigint"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            recommend.explain_recommendations(ratings, users=users), expected
        )
    assert len(expected) == 6 and 0 < sum(weight_counts) < full_count / 100


def test_join_order_is_chosen_by_measured_cost(sample):
    users = sample.frame.select("user_id").distinct().orderBy("user_id")
    small_subset, large_subset = (
        materialize(sample.frame.join(users.limit(count), "user_id"))
        for count in (3, 400)
    )
    assert isinstance(
        choose_cooccurrence_scorer(sample, small_subset), CoRaterScorer
    ) and isinstance(choose_cooccurrence_scorer(sample, large_subset), Scorer)


def test_tiered_top_k_is_exact_and_prunes_most_tiers(spark, sample, monkeypatch):
    expected = recommend.recommend_top_k(sample).toArrow()
    scanned_fractions = []
    original_tiles = tiers.TieredWeights.tiles

    def spy_tiles(self, tiered_ratings, selected_tiers, min_tiles):
        reachable_count = (
            tiered_ratings.select("user_id", explode("tiers")).distinct().count()
        )
        scanned_fractions.append(
            getattr(selected_tiers, "frame", selected_tiers)
            .select(explode("visited"))
            .count()
            / reachable_count
        )
        return original_tiles(self, tiered_ratings, selected_tiers, min_tiles)

    monkeypatch.setattr(tiers.TieredWeights, "tiles", spy_tiles)
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(recommend.recommend_top_k(sample), expected)
    assert len(scanned_fractions) == 2 and sum(scanned_fractions) < 1 / 3


@pytest.mark.parametrize("users", [60, 1])
def test_tiers_handle_ties_negative_weights_fill_values_and_buckets(spark, users):
    rng = random.Random(5)
    weight_rows = [
        (a, b, rng.choice([-1, 1, 1, 2]) / (1 + a // 9))
        for a in range(150)
        for b in rng.sample(range(150), 40)
    ]
    weights = create_small_dataframe(
        spark, weight_rows, "movie_a bigint, movie_b bigint, weight double"
    )
    rating_rows = [
        (user, movie, float(rng.randrange(-1, 4)))
        for user in range(users)
        for movie in rng.sample(range(160), 3)
    ]
    ratings = create_small_dataframe(
        spark, rating_rows, "user_id bigint, movie_id bigint, rating double"
    )
    k_and_fill = ((col("user_id") + 1) % 4 * 9).cast("int"), col("user_id") % 3
    expected = Scorer(weights).recommend(ratings, *k_and_fill).toArrow()
    with settings(spark, LARGE_SCALE_CONF | {TASK_ROWS_KEY: 500}):
        assert_same_rows(Scorer(weights).recommend(ratings, *k_and_fill), expected)


def test_large_tier_replicates_rows_only_to_tiles_referencing_their_movie(
    spark, monkeypatch
):
    rng = random.Random(7)
    row_counts = []
    original_tiles = tiers.TieredWeights.tiles
    weight_rows = [
        (a, b, rng.randrange(1, 9) / 8)
        for a in range(2000)
        for b in rng.sample(range(2000), 2)
    ]
    weights = create_small_dataframe(
        spark, weight_rows, "movie_a bigint, movie_b bigint, weight double"
    )
    rating_rows = [
        (user, movie, float(rng.randrange(6)))
        for user in range(1000)
        for movie in rng.sample(range(2000), 3)
    ]
    # These users have already rated a candidate movie, so their ratings must also reach that movie's own bucket.
    rating_rows += [
        (1000 + user, movie, 5.0)
        for user, weight_row in enumerate(weight_rows[:100])
        for movie in set(weight_row[:2])
    ]
    ratings = create_small_dataframe(
        spark, rating_rows, "user_id bigint, movie_id bigint, rating double"
    )
    expected = Scorer(weights).recommend(ratings, 3).toArrow()

    def spy_tiles(self, *args):
        row_counts.append((tiled := materialize(original_tiles(self, *args))).rows)
        return tiled.frame

    monkeypatch.setattr(tiers.TieredWeights, "tiles", spy_tiles)
    monkeypatch.setattr(tiers, "MOST_TIERS", 2)
    monkeypatch.setattr(tiers, "FIRST_VISITS", 1)
    monkeypatch.setattr(tiers, "task_rows", lambda _: 100)
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(Scorer(weights).recommend(ratings, 3), expected)
    assert len(row_counts) == 2 and max(row_counts) < 3 * (
        len(weight_rows) + len(rating_rows)
    )


def test_random_walk_without_broadcast_avoids_dense_user_movie_matrix(
    spark, sample, monkeypatch
):
    interactions = sample.select(*RATING_KEY)
    user_counts = []
    original_walk = walks._TiledWalkSearch.walk
    expected = recommend.random_walk_recommendations(interactions).toArrow()

    def spy_walk(self, seeds):
        user_counts.append(seeds.select("user_id").distinct().count())
        return original_walk(self, seeds)

    monkeypatch.setattr(walks._TiledWalkSearch, "walk", spy_walk)
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(recommend.random_walk_recommendations(interactions), expected)
    assert (
        len(user_counts) == 3
        and max(user_counts) < len(expected["user_id"].unique()) / 5
    )


def test_prefix_index_finds_all_similar_movies_with_fewer_joined_rows(spark):
    rng = np.random.default_rng(6)
    rows = [
        (user, f"m{user % 100}-{part}", 4.0)
        for user in range(2000)
        for part in rng.choice(4, 2, replace=False)
    ]
    rows += [
        (-user, f"m{n // 4}-{n % 4}", 3.0)
        for user in range(1, 13)
        for n in rng.choice(400, 200, replace=False)
    ]
    ratings = materialize(create_small_dataframe(spark, rows, RATINGS_SCHEMA))
    exact = collect_as_dict(
        item_cosine(ratings).filter("movie_a < movie_b AND similarity > 0.3"),
        PAIR_KEY,
        "similarity",
    )
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_as_dict(
            close_movies.approx_item_cosine(ratings), PAIR_KEY, "similarity"
        )
    assert {pair for pair, cosine in exact.items() if cosine >= 0.4} < set(
        actual
    ) and max(actual.values()) > 0.4
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})
    joined_count = close_movies.join_prefixes(
        close_movies.normalize_and_sample_ratings(ratings, 1024).frame, 0.3
    ).count()
    assert joined_count < cooccurrence.item_pairs(ratings).count() / 4


def test_samples_are_replicated_once_per_tile_and_match_reference_estimates(spark):
    rng = random.Random(8)
    rows = [
        (user, f"m{n}", rng.randrange(-2, 11) / 2)
        for user in range(200)
        for n in rng.sample(range(90), 70)
    ]
    ratings = materialize(create_small_dataframe(spark, rows, RATINGS_SCHEMA))
    normalized = close_movies.normalize_and_sample_ratings(ratings, 64)
    samples_by_movie = defaultdict(dict)
    for user, movie, rating in collect_sorted_rows(
        normalized.frame.filter("is_drawn").select(*RATING_KEY, "rating")
    ):
        samples_by_movie[movie][user] = rating

    def estimate_cosine(a: dict, b: dict) -> float:
        return min(
            1,
            sum(
                a[user] * b[user] / min(1, 64 * a[user] ** 2, 64 * b[user] ** 2)
                for user in a.keys() & b
            ),
        )

    similar_pairs = materialize(
        close_movies.approx_item_cosine(ratings, sample_size=64, most_error=9)
    )
    actual = collect_as_dict(similar_pairs.frame, PAIR_KEY, "similarity")
    assert len(actual) > 2000 and actual == pytest.approx(
        {
            (a, b): estimate_cosine(samples_by_movie[a], samples_by_movie[b])
            for a, b in actual
        }
    )
    assert (
        close_movies.build_sample_tiles(similar_pairs.select(*PAIR_KEY), normalized, 4)
        .filter("sample IS NOT NULL")
        .count()
        <= 3 * 90
    )
