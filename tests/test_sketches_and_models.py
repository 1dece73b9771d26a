import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tastegraph.functions.numbers import unit_hash
from tastegraph.models import factors
from tastegraph.models.biases import BiasModel
from tastegraph.models.calibration import Calibration
from tastegraph.models.clusters import cluster_movies
from tastegraph.models.embeddings import MovieEmbeddings
from tastegraph.models.factors import ImplicitFactors, RatingFactors, factorize
from tastegraph.models.neighbours import NeighbourModel
from tastegraph.operators import close_movies, sketches
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.operators.similarity import item_cosine
from tastegraph.session import settings
from tastegraph.sources.scratch import materialize
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests import samples
from tests.samples import RATINGS_SCHEMA
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)

CELLS_SCHEMA = "user_id bigint, movie_id string"
EXAMPLES_SCHEMA = (
    "user_mean double, movie_mean double, neighbour_offset double, rating double"
)


def test_sampled_cosine_estimates_are_accurate_and_deterministic(spark):
    """Each movie has about 12,000 raters, of which one in twelve is sampled."""
    grid = spark.range(120_000).selectExpr(
        "id div 6 AS user_id", "string(id % 6) AS movie_id", "id"
    )
    row_hash = xxhash64("id", lit(1))
    ratings = grid.filter(pmod(row_hash, 10) < 6).select(
        *RATING_KEY, (pmod(row_hash, 7) + 1.0).alias("rating")
    )
    exact = collect_as_dict(
        item_cosine(ratings).filter("movie_a < movie_b"), PAIR_KEY, "similarity"
    )
    estimates = close_movies.approx_item_cosine(ratings).toArrow()
    assert collect_as_dict(estimates, PAIR_KEY, "similarity") == pytest.approx(
        exact, abs=0.1
    )
    assert collect_as_dict(estimates, PAIR_KEY, "similarity") != pytest.approx(
        exact, abs=1e-4
    )
    assert_same_rows(close_movies.approx_item_cosine(ratings.repartition(3)), estimates)


def test_noisy_cosine_estimate_falls_back_to_exact_computation(spark):
    """The niche movie's only rater has a low sampling probability for the popular one, which inflates the estimate."""
    min_hash_user = spark.range(5000).orderBy(unit_hash("id")).first().id
    popular_ratings = spark.range(5000).selectExpr(
        "id AS user_id", "'wide' AS movie_id", "1D AS rating"
    )
    ratings = popular_ratings.union(
        create_small_dataframe(spark, [(min_hash_user, "niche", 1.0)], RATINGS_SCHEMA)
    )
    result = close_movies.approx_item_cosine(
        ratings, threshold=0.01, sample_size=16, most_error=0.1
    )
    assert collect_sorted_rows(result) == [("niche", "wide", pytest.approx(5000**-0.5))]


def test_jaccard_estimates_for_identical_overlapping_and_disjoint_audiences(spark):
    audiences = {
        "a": range(300),
        "b": range(300),
        "c": range(300),
        "half": range(150),
        "other": range(500, 800),
    }
    interactions = create_small_dataframe(
        spark,
        [(user, movie) for movie, users in audiences.items() for user in users],
        CELLS_SCHEMA,
    )
    expected = dict.fromkeys(combinations("abc", 2), 1.0) | {
        (movie, "half"): 0.5 for movie in "abc"
    }
    assert collect_as_dict(
        sketches.estimate_jaccard_similarity(interactions), PAIR_KEY, "overlap"
    ) == pytest.approx(expected, abs=0.1)


def test_frequent_pairs_are_exact(spark, either_way):
    rows = samples.make_grouped_ratings(seed=6)
    histories = [
        sorted(movie for rater, movie, _ in rows if rater == user)
        for user in range(150)
    ]
    counts = Counter(pair for history in histories for pair in combinations(history, 2))
    expected = {
        pair: count for pair, count in counts.items() if 200 * count >= counts.total()
    }
    assert 0 < len(expected) < len(counts)
    result = sketches.find_frequent_pairs(
        create_small_dataframe(spark, rows, RATINGS_SCHEMA), 0.005
    )
    assert collect_as_dict(result, PAIR_KEY, "pair_count") == expected


def test_sampling_preserves_short_histories_and_total_pair_count(spark):
    interactions = [(1, f"m{i}") for i in range(30)] + [
        (2, "x"),
        (2, "y"),
        (3, "x"),
        (3, "y"),
        (4, "x"),
    ]
    counts = collect_as_dict(
        sketches.estimate_cooccurrence(
            create_small_dataframe(spark, interactions, CELLS_SCHEMA), 5
        ),
        PAIR_KEY,
        "pair_count",
    )
    assert counts.pop(("x", "y")) == 2
    assert list(counts.values()) == [30 * 29 / 20] * 10


def test_saved_biases_predict_known_and_unknown_ids(spark, tmp_path):
    ratings = create_small_dataframe(
        spark, [(1, "x", 5.0), (2, "1", 1.0)], RATINGS_SCHEMA
    )
    BiasModel.fit(ratings, tolerance=1e-7).save(f"{tmp_path}/model")
    test_df = create_small_dataframe(
        spark, [(1, "x"), (1, "new"), (9, "1"), (9, "new")], CELLS_SCHEMA
    )
    predictions = collect_as_dict(
        BiasModel.load(spark, f"{tmp_path}/model").predict(test_df),
        RATING_KEY,
        "prediction",
    )
    expected = {
        (1, "x"): 3 + 2 / 6,
        (1, "new"): 3 + 1 / 6,
        (9, "1"): 3 - 1 / 6,
        (9, "new"): 3,
    }
    assert predictions == pytest.approx(expected)


def test_model_rejects_overwrite_and_partial_load(spark, tmp_path):
    model = ImplicitFactors(spark.range(1), spark.range(1)).save(f"{tmp_path}/model")
    with pytest.raises(FileExistsError):
        model.save(f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError):
        RatingFactors.load(spark, f"{tmp_path}/model")


def generate_two_cluster_ratings() -> tuple[list, list]:
    """Return training and held-out ratings that biases alone cannot fit: each user cluster prefers half the movies."""
    rows = [
        (user, f"m{movie}", 5.0 if (user + movie) % 2 else 1.0)
        for user in range(60)
        for movie in range(20)
    ]
    random.Random(7).shuffle(rows)
    return rows[200:], rows[:200]


def test_saved_factors_predict_held_out_ratings_and_fall_back_for_new_movies(
    spark, tmp_path
):
    train, held_out = generate_two_cluster_ratings()
    RatingFactors.fit(create_small_dataframe(spark, train, RATINGS_SCHEMA)).save(
        f"{tmp_path}/model"
    )
    test_df = create_small_dataframe(
        spark, [*held_out, (0, "new", 3.0)], RATINGS_SCHEMA
    )
    rows = collect_sorted_rows(
        RatingFactors.load(spark, f"{tmp_path}/model").predict(test_df)
    )
    assert len(rows) == 201
    assert (
        np.sqrt(
            np.mean([(prediction - rating) ** 2 for _, _, rating, prediction in rows])
        )
        < 0.7
    )


@pytest.mark.parametrize("confidence", [None, 10.0], ids=["ratings", "implicit"])
def test_factors_are_exact_least_squares_solutions_regardless_of_sharding(
    spark, confidence
):
    rows = [
        (user, movie, abs(rating) + 1)
        for user, movie, rating in samples.make_skewed_ratings(3, users=60, movies=40)
    ]
    ratings = create_small_dataframe(spark, rows, RATINGS_SCHEMA)
    fits = (
        factorize(ratings, 3, 1, 0.1, confidence, shard_size)
        for shard_size in (1000, 15)
    )
    (users, movies), sharded_fit = (
        [
            collect_as_dict(factors_df, key, "vector")
            for factors_df, key in zip(fit, RATING_KEY)
        ]
        for fit in fits
    )
    for unsharded, sharded in zip((users, movies), sharded_fit):
        np.testing.assert_allclose(
            [sharded[key] for key in unsharded], list(unsharded.values()), rtol=1e-7
        )

    movie_vectors = np.array(list(movies.values()))
    ratings_by_key = {(user, movie): rating for user, movie, rating in rows}
    for user, user_vector in users.items():
        row = np.array([ratings_by_key.get((user, movie), 0) for movie in movies])
        weights, targets = (
            (row > 0, row) if confidence is None else (1 + confidence * row, row > 0)
        )
        gradient = weights * (
            movie_vectors @ user_vector - targets
        ) @ movie_vectors + 0.1 * np.count_nonzero(row) * np.array(user_vector)
        np.testing.assert_allclose(gradient, 0, atol=1e-8)


def test_als_iteration_shuffles_vectors_but_not_ratings(spark):
    ratings = spark.range(20_000).selectExpr(
        "id div 20 AS user_id", "id % 50 AS movie_id", "1D AS rating"
    )
    vectors = spark.range(50).selectExpr("id", "array(1D, 2D) AS vector")
    with settings(spark, LARGE_SCALE_CONF):
        rating_blocks = factors._RatingBlocks(
            materialize(ratings), *RATING_KEY, 2, factors.SHARD_RATINGS
        )
        shuffled = rating_blocks.meet(
            materialize(vectors),
            lambda _, block_vectors: block_vectors.select(["other"]),
            "other bigint",
        )
        assert shuffled.count() < 20_000 / 20
    plan_above_ratings_scan = get_physical_plan(shuffled).partition("Scan ExistingRDD")[
        0
    ]
    assert (
        "Exchange" not in plan_above_ratings_scan
        and "Exchange" in get_physical_plan(shuffled)
    )


def test_recommend_prunes_tiles_of_low_norm_vectors(spark, monkeypatch):
    probe_counts = []
    original_score_tiles = factors._best_on_shelves

    def score_tiles_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_score_tiles(probes, *args)

    monkeypatch.setattr(factors, "_best_on_shelves", score_tiles_spy)
    users = spark.range(10).selectExpr("id AS user_id", "array(1D, 0D) AS vector")
    movies = spark.range(1, 201).selectExpr(
        "string(id) AS movie_id", "array(1 / id, 1 / id) AS vector"
    )
    recommendations = ImplicitFactors(users, movies).recommend(
        create_small_dataframe(spark, [(0, "1")], CELLS_SCHEMA), k=1, tile_movies=5
    )
    assert collect_as_dict(recommendations, "user_id", "movie_id") == {
        0: "2"
    } | dict.fromkeys(range(1, 10), "1")
    assert sum(probe_counts) == 10


def test_factor_recommendations_are_exact_across_tiles(spark):
    rng = np.random.default_rng(8)
    users = {user: rng.integers(-2, 3, 3).astype(float).tolist() for user in range(30)}
    movies = {
        f"m{movie:02d}": rng.integers(-2, 3, 3).astype(float).tolist()
        for movie in range(25)
    }
    seen = {
        (user, movie) for user in users for movie in movies if rng.random() < user / 29
    } | {(0, "unknown")}
    model = ImplicitFactors(
        create_small_dataframe(
            spark, list(users.items()), "user_id bigint, vector array<double>"
        ),
        create_small_dataframe(
            spark, list(movies.items()), "movie_id string, vector array<double>"
        ),
    )
    expected = []
    for user, user_vector in users.items():
        ranked = sorted(
            (-np.dot(user_vector, vector), movie)
            for movie, vector in movies.items()
            if (user, movie) not in seen
        )
        expected += [
            (user, i + 1, movie, -score) for i, (score, movie) in enumerate(ranked[:4])
        ]
    assert (
        collect_sorted_rows(
            model.recommend(
                create_small_dataframe(spark, list(seen), CELLS_SCHEMA),
                k=4,
                tile_movies=8,
            )
        )
        == expected
    )


def test_saved_neighbour_model_scores_new_user_with_learned_weights(spark, tmp_path):
    rows = [
        (1, "a", 4.0),
        (1, "b", 2.0),
        (2, "a", 2.0),
        (2, "b", 1.0),
        (3, "alone", 5.0),
    ]
    NeighbourModel.learned(
        create_small_dataframe(spark, rows, RATINGS_SCHEMA), penalty=5.0
    ).save(f"{tmp_path}/model")
    model = NeighbourModel.load(spark, f"{tmp_path}/model")
    assert collect_sorted_rows(model.weights) == [
        ("a", "b", 2, 1.0),
        ("b", "a", 2, 0.4),
    ]
    new_user_ratings = create_small_dataframe(spark, [(9, "a", 5.0)], RATINGS_SCHEMA)
    assert collect_sorted_rows(model.scorer().recommend(new_user_ratings, 3)) == [
        (9, 1, "b", 2.0)
    ]


def test_saved_calibration_recovers_exact_linear_combination(spark, tmp_path):
    features = np.random.default_rng(9).normal(3, 1, (20, 3))
    examples = create_small_dataframe(
        spark,
        np.column_stack([features, features @ [0.5, 2, -1] + 0.25]).tolist(),
        EXAMPLES_SCHEMA,
    )
    Calibration.fit(examples).save(f"{tmp_path}/model")
    predicted = Calibration.load(spark, f"{tmp_path}/model").predict(examples).toArrow()
    np.testing.assert_allclose(predicted["prediction"], predicted["rating"])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0, 4.0)],
        [(0.1 * n, 0.3 * n + 1, float(n * n), float(n % 3)) for n in range(9)],
    ],
    ids=["no examples", "too few", "dependent features"],
)
def test_rank_deficient_calibration_has_null_coefficients(spark, rows):
    terms = collect_sorted_rows(
        Calibration.fit(create_small_dataframe(spark, rows, EXAMPLES_SCHEMA)).terms
    )
    assert [row[1:] for row in terms] == [(None, len(rows))] * 4


def test_clustering_recovers_ground_truth_groups(spark):
    cross_group_ratings = [
        (900, "a00", 3.0),
        (900, "b00", 3.0),
        (901, "b01", 3.0),
        (901, "c01", 3.0),
        (902, "solo", 3.0),
    ]
    clusters = collect_sorted_rows(
        cluster_movies(
            create_small_dataframe(
                spark,
                samples.make_grouped_ratings(seed=10) + cross_group_ratings,
                RATINGS_SCHEMA,
            )
        )
    )
    expected = [
        (f"{group}{movie:02d}", f"{group}00", 12)
        for group in "abc"
        for movie in range(12)
    ]
    assert clusters == [*expected, ("solo", "solo", 1)]


def test_embeddings_are_more_similar_within_groups_than_across_groups(spark):
    edge_cases = [(900, "solo", 3.0), (900, "solo", 4.0), (901, None, 1.0)]
    rows = samples.make_rating_log_rows(
        samples.make_grouped_ratings(seed=11) + edge_cases
    )
    vectors = collect_as_dict(
        MovieEmbeddings.fit(
            create_small_dataframe(spark, rows, SCHEMAS["ratings"])
        ).vectors,
        "movie_id",
        "embedding",
    )
    assert vectors.pop("solo") == [0.0] * 16
    assert [np.linalg.norm(vector) for vector in vectors.values()] == pytest.approx(
        [1] * 36
    )
    cosines = {
        (a, b): np.dot(vectors[a], vectors[b]) for a, b in combinations(vectors, 2)
    }
    within_group = [cosine for (a, b), cosine in cosines.items() if a[0] == b[0]]
    assert min(within_group) > max(
        cosine for (a, b), cosine in cosines.items() if a[0] != b[0]
    )
