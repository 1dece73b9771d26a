import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tastegraph.functions import kernels
from tastegraph.operators import (
    cooccurrence,
    evaluation,
    filling,
    recommend,
    similarity,
)
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.ratings import RATING_KEY, dedupe_ratings, hold_out_latest
from tastegraph.operators.scoring import (
    Scorer,
    cooccurrence_scorer,
    partial_scores,
    sum_scores,
)
from tastegraph.session import settings
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests import samples
from tests.samples import MOVIES, RATINGS_SCHEMA, timestamp_at_day, make_rating_log_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def worked(spark):
    return create_small_dataframe(spark, samples.RATINGS, RATINGS_SCHEMA)


def get_first_matrix_row(pairs, column: str) -> list:
    return [
        value
        for (a, _), value in sorted(collect_as_dict(pairs, PAIR_KEY, column).items())
        if a == MOVIES[0]
    ]


def test_cooccurrence_weights_match_worked_example(worked):
    model = cooccurrence.cooccurrence_weights(worked).toArrow()
    assert len(model) == 43
    assert get_first_matrix_row(model, "pair_count") == [5, 3, 4, 4, 2, 2, 1]
    assert get_first_matrix_row(model, "weight") == [
        count / 21 for count in (5, 3, 4, 4, 2, 2, 1)
    ]


def test_scores_and_recommendations_match_worked_example(worked, either_way):
    scores = recommend.item_cf_scores(worked)
    assert collect_as_dict(scores, RATING_KEY, "score") == pytest.approx(
        samples.SCORES, abs=1e-6
    )
    recommendations = recommend.recommend_top_k(worked).toArrow()
    assert [
        int(movie) - 10000 for _, _, movie, _ in collect_sorted_rows(recommendations)
    ] == [4, 6, 5, 6, 5, 7, 6, 3, 2, 2, 5, 7, 7]
    assert_same_rows(recommend.top_k_unrated(scores, worked), recommendations)


def test_scoring_user_subset_keeps_all_users_in_model(spark, worked):
    scores = recommend.item_cf_scores(
        worked,
        users=create_small_dataframe(spark, [(3,), (3,), (99,)], "user_id bigint"),
    )
    assert collect_as_dict(scores, "movie_id", "score") == pytest.approx(
        dict(zip(MOVIES, samples.SCORE_MATRIX[3])), abs=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "scores"),
    [
        (
            [(1, "x", 4.0), (2, "y", 2.0), (None, "x", 1.0)],
            [(1, "x", 4.0), (2, "y", 2.0)],
        ),
        ([(1, "x", 2.0), (1, "x", 4.0), (1, "y", 1.0)], [(1, "x", 3.0), (1, "y", 3.0)]),
        ([(1, "x", float("inf"))], []),
    ],
    ids=["no common movie", "repeated rating", "nothing usable"],
)
def test_scores_handle_edge_case_ratings(spark, rows, scores):
    assert (
        collect_sorted_rows(
            recommend.item_cf_scores(
                create_small_dataframe(spark, rows, RATINGS_SCHEMA)
            )
        )
        == scores
    )


def test_id_column_types_are_preserved(spark, either_way):
    rows = [("ann", 10, 4), ("bo", 10, 2), ("bo", 9, 2)]
    ratings = create_small_dataframe(
        spark, rows, "user_id string, movie_id bigint, rating int"
    )
    assert collect_sorted_rows(recommend.recommend_top_k(ratings)) == [
        ("ann", 1, 9, 2.0)
    ]


def test_dedupe_never_replaces_valid_rating_with_invalid_row(spark):
    rows = make_rating_log_rows(
        [
            (1, "x", 5.0),
            (1, "x", 0.0),
            (1, "x", None),
            (1, "x", float("nan")),
            (1, "X", -1.0),
        ]
    )
    latest = dedupe_ratings(
        create_small_dataframe(spark, [*rows, rows[0]], SCHEMAS["ratings"]),
        "rating_id",
        keep=("rated_at",),
    )
    assert collect_sorted_rows(latest) == [
        (1, "X", 5, -1.0, timestamp_at_day(5), 1),
        (1, "x", 2, 0.0, timestamp_at_day(2), 3),
    ]


def test_recommendations_match_dense_matrix_product_on_skewed_ratings(
    spark, either_way
):
    rows = samples.make_skewed_ratings(seed=1)
    movies = sorted({movie for _, movie, _ in rows})
    rating_matrix = np.zeros((120, len(movies)))
    rated_mask = np.zeros((120, len(movies)))
    for user, movie, rating in rows:
        (
            rating_matrix[user, movies.index(movie)],
            rated_mask[user, movies.index(movie)],
        ) = (rating, 1)
    pair_counts = rated_mask.T @ rated_mask
    scores = rating_matrix @ pair_counts / pair_counts.sum(axis=1)
    expected = []
    for user, row in enumerate(scores):
        top_movies = [
            movie
            for movie in np.argsort(-row.round(9), kind="stable")
            if not rated_mask[user, movie]
        ][: user % 5]
        expected += [
            (user, i + 1, movies[movie], pytest.approx(row[movie]))
            for i, movie in enumerate(top_movies)
        ]

    ratings = create_small_dataframe(spark, rows, RATINGS_SCHEMA)
    scorer = Scorer(cooccurrence.cooccurrence_weights(ratings))
    assert (
        collect_sorted_rows(scorer.recommend(ratings, col("user_id") % 5)) == expected
    )
    np.testing.assert_allclose(
        [score for _, _, score in collect_sorted_rows(scorer.scores(ratings))],
        scores.ravel(),
        atol=1e-12,
    )


def test_heavy_user_scores_match_full_pair_expansion(spark, either_way):
    rows = [
        *samples.make_skewed_ratings(seed=2, users=40, movies=300),
        *((-1, f"m{n}", 2.0) for n in range(150, 380)),
    ]
    ratings = dedupe_ratings(
        create_small_dataframe(
            spark, [*rows, *rows[::7], (-2, "apart", 1.0)], RATINGS_SCHEMA
        )
    )
    pairwise_scorer = Scorer(cooccurrence.cooccurrence_weights(ratings, "row_count"))
    factored_scorer = cooccurrence_scorer(ratings, "row_count")
    assert type(factored_scorer) is not Scorer
    fill = col("user_id") % 3
    assert_same_rows(
        factored_scorer.scores(ratings, fill), pairwise_scorer.scores(ratings, fill)
    )
    assert_same_rows(
        factored_scorer.recommend(ratings, 3), pairwise_scorer.recommend(ratings, 3)
    )


def test_heavy_user_skips_pair_expansion(spark):
    """Expanding this user's history would produce ten billion pairs."""
    heavy_user = spark.range(100_000).selectExpr(
        "0L AS user_id", "format_string('m%06d', id) AS movie_id", "3D AS rating"
    )
    other_users = create_small_dataframe(
        spark,
        [(1, "m000000", 4.0), (2, "m000000", 1.0), (2, "m099999", 1.0)],
        RATINGS_SCHEMA,
    )
    assert collect_sorted_rows(
        recommend.recommend_top_k(heavy_user.union(other_users), k=2).filter(
            "user_id < 2"
        )
    ) == [
        (1, 1, "m099999", pytest.approx(2 * 4 / 100_002)),
        (1, 2, "m000001", pytest.approx(4 / 100_000)),
    ]


def test_multiple_heavy_users_skip_pair_expansion(spark):
    """Expanding these users' histories would produce half a billion pairs."""
    heavy_users = spark.range(100_000).selectExpr(
        "id % 20 AS user_id", "format_string('m%04d', id div 20) AS movie_id"
    )
    scorer = cooccurrence_scorer(heavy_users)
    assert scorer._weights.rows == 100_000
    new_user = create_small_dataframe(spark, [(99, "m0000", 4.0)], RATINGS_SCHEMA)
    assert collect_sorted_rows(scorer.recommend(new_user, 1)) == [
        (99, 1, "m0001", pytest.approx(4 / 5000))
    ]


def test_dense_scores_and_random_walks_need_no_shuffle_after_scoring(worked, spark):
    with settings(spark, LARGE_SCALE_CONF):
        filled_scores = filling.mean_filled_scores(worked)
        target_scores = cooccurrence_scorer(worked).scores_at(
            worked, create_small_dataframe(spark, [(1, "10007", 0.0)], RATINGS_SCHEMA)
        )
        assert collect_sorted_rows(target_scores) == [
            (1, "10007", pytest.approx(samples.SCORES[1, "10007"]))
        ]
    for result in (
        filled_scores,
        target_scores,
        recommend.random_walk_recommendations(worked),
    ):
        assert (
            "Exchange"
            not in get_physical_plan(result).partition("FlatMapGroupsInArrow")[0]
        )


def test_sparse_random_walk_matches_dense_implementation(monkeypatch):
    rng = np.random.default_rng(12)
    weight_rows = [
        (a, b, rng.random())
        for a in range(60)
        for b in range(60)
        if a == b or rng.random() < 0.03
    ]
    model = kernels.pack_weights(
        pa.table(list(map(list, zip(*weight_rows))), [*PAIR_KEY, "weight"])
    )
    seed_rows = [
        (user, movie, 0.5, 0.0, 3)
        for user in range(40)
        for movie in rng.choice(60, 2, replace=False)
    ]
    block = pa.table(
        list(map(list, zip(*seed_rows))), [*RATING_KEY, "rating", "fill", "wanted"]
    )
    dense_result = pa.Table.from_batches(kernels.best_walks(block, model, 3, 0.2, 9))
    monkeypatch.setattr(kernels, "DENSE_MOVIES", 0)
    monkeypatch.setattr(kernels, "RUN_LENGTH", 50)
    assert len(dense_result) > 100
    assert_same_rows(
        pa.Table.from_batches(kernels.best_walks(block, model, 3, 0.2, 9)), dense_result
    )


def test_wide_sparse_model_matches_sum_of_partial_scores(spark):
    chain_rows = [
        (user, f"m{user + offset}", float(offset))
        for user in range(3000)
        for offset in (0, 1)
    ]
    weights = cooccurrence.cooccurrence_weights(
        create_small_dataframe(spark, chain_rows, RATINGS_SCHEMA)
    )
    ratings = create_small_dataframe(
        spark, [*chain_rows, (0, "unknown", 5.0), (-1, "unknown", 5.0)], RATINGS_SCHEMA
    )
    assert_same_rows(
        Scorer(weights).scores(ratings), sum_scores(partial_scores(weights, ratings))
    )


def test_mean_filled_scores_match_scoring_the_filled_matrix(
    spark, either_way, monkeypatch
):
    monkeypatch.setattr(filling, "SHELF_SIZE", 2)
    ratings = create_small_dataframe(
        spark, [*samples.RATINGS, (6, "apart", 0.0)], RATINGS_SCHEMA
    )
    filled = filling.fill_ratings(ratings)
    filled_rows = collect_sorted_rows(filled)
    assert len(filled_rows) == 6 * 8
    assert {
        (1, "10001", True, 5.0, 5.0),
        (1, "apart", False, 0.0, 3.5),
        (6, "apart", True, 0.0, 0.0),
    } < set(filled_rows)

    scores = filling.mean_filled_scores(ratings).toArrow()
    dense_ratings = filled.select(*RATING_KEY, col("mean_filled").alias("rating"))
    assert_same_rows(
        scores,
        sum_scores(
            partial_scores(cooccurrence.cooccurrence_weights(ratings), dense_ratings)
        ),
    )
    first_user_scores = [3.595238, 3.5, 3.529412, 3.611111, 3.65, 3.55, 3.875, 3.5]
    assert [
        score for user, _, score in collect_sorted_rows(scores) if user == 1
    ] == pytest.approx(first_user_scores, abs=1e-6)


def test_similarities_match_worked_example(worked):
    cosines = [1.0, 0.755402, 0.795131, 0.782734, 0.468997, 0.739795, 0.232495]
    correlations = [1.0, 0.147442, 0.045720, -0.148734, -0.430825, 0.541736, -0.589768]
    assert get_first_matrix_row(
        similarity.item_cosine(worked), "similarity"
    ) == pytest.approx(cosines, abs=1e-6)
    pairs = similarity.item_covariance(worked).toArrow()
    assert get_first_matrix_row(pairs, "covariance") == pytest.approx(
        [2.3, 0.35, 0.125, -0.425, -1.45, 1.8, -2.0]
    )
    assert get_first_matrix_row(pairs, "correlation") == pytest.approx(
        correlations, abs=1e-6
    )


def test_correlations_include_movies_without_co_raters(worked):
    rating_matrix = np.array(
        [[rating or 0 for rating in row] for row in samples.RATING_MATRIX.values()]
    )
    actual = collect_sorted_rows(similarity.correlations_with(worked, "10007"))
    assert [co_raters for _, _, co_raters, _ in actual] == [1, 0, 0, 1, 1, 0, 1]
    assert [correlation for _, _, _, correlation in actual] == pytest.approx(
        np.corrcoef(rating_matrix.T)[6]
    )
    assert similarity.correlations_with(worked, "unknown").isEmpty()


def test_undefined_similarities_are_null(spark):
    rows = [
        (user, movie, rating)
        for user in range(3)
        for movie, rating in (("same", 0.1), ("zero", 0.0))
    ]
    ratings = create_small_dataframe(spark, rows, RATINGS_SCHEMA)
    assert [row[3] for row in collect_sorted_rows(similarity.item_cosine(ratings))] == [
        pytest.approx(1),
        None,
        None,
        None,
    ]
    assert {
        row[3] for row in collect_sorted_rows(similarity.item_covariance(ratings))
    } == {None}
    assert {
        row[2]
        for row in collect_sorted_rows(
            similarity.item_covariance(ratings.filter("user_id = 0"))
        )
    } == {None}


def test_directional_cooccurrence_uses_earliest_rating_and_ignores_ties(spark):
    events = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "a", 3),
        (2, "b", 1),
        (2, "a", 2),
        (2, "c", 2),
        (3, "a", 1),
        (3, "b", 5),
    ]
    log_rows = [
        (rating_id, user, movie, 3.0, timestamp_at_day(day), timestamp_at_day(9))
        for rating_id, (user, movie, day) in enumerate(events)
    ]
    log_rows.append((9, 3, "c", 3.0, None, timestamp_at_day(9)))
    counts = cooccurrence.directional_cooccurrence(
        create_small_dataframe(spark, log_rows, SCHEMAS["ratings"])
    )
    assert collect_sorted_rows(counts) == [
        ("a", "b", 2, 1, 1.0),
        ("b", "a", 1, 2, 0.5),
        ("b", "c", 1, 0, 0.5),
    ]


def test_answer_requests_handles_duplicates_unknown_users_and_edge_case_k(
    spark, worked, either_way
):
    request_rows = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, None),
        (3, 5, 2**31 - 1),
        (4, 2, 0),
        (5, None, 2),
        (6, 99, 1000),
        (7, 99, -1),
    ]
    requests = create_small_dataframe(
        spark, request_rows, "request_id bigint, user_id bigint, k int"
    )
    movies_by_request = {}
    for request, position, user, movie, score in collect_sorted_rows(
        recommend.answer_requests(requests, worked)
    ):
        movies_by_request.setdefault(request, []).append(int(movie) - 10000)
        assert position == len(movies_by_request[request]) and (score is None) == (
            user not in samples.RATING_MATRIX
        )
    assert movies_by_request == {
        1: [4],
        2: [4, 6, 5],
        3: [7],
        5: [1, 3],
        6: [1, 3, 4, 2, 5, 6, 7],
    }


def test_holds_out_latest_20_percent_per_user(spark):
    rows = [
        (user, f"m{index}", 3.0, index)
        for user, count in ((1, 4), (2, 5), (3, 14))
        for index in range(count)
    ]
    train, held_out = hold_out_latest(
        create_small_dataframe(spark, rows, f"{RATINGS_SCHEMA}, rating_id bigint")
    )
    assert collect_sorted_rows(held_out.frame.select(*RATING_KEY)) == [
        (2, "m4"),
        (3, "m12"),
        (3, "m13"),
    ]
    assert train.frame.count() == 20


def test_evaluation_metrics_are_null_for_empty_holdout(worked):
    empty_holdout = worked.limit(0)
    expected = [(fill, 0, None, None, None) for fill in ("mean", "zero")]
    assert (
        collect_sorted_rows(evaluation.compare_fill_strategies(worked, empty_holdout))
        == expected
    )
    expected = [(method, 0, 0, None, None) for method in ("cooccurrence", "cosine")]
    assert (
        collect_sorted_rows(evaluation.compare_similarities(worked, empty_holdout))
        == expected
    )
