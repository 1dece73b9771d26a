"""Check that rounded, approximate and model-based queries meet their documented accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.ratings import RATING_KEY
from tastegraph.plans import (
    learning,
    learning_sql,
    link_files,
    link_files_sql,
    link_structure,
    link_structure_sql,
    ranks,
    ranks_sql,
    similarities,
    similarities_sql,
    streams,
    streams_sql,
)
from tests.support import (
    EDGE_CASE_DATASET,
    assert_same_rows,
    collect_as_dict,
    parametrize_queries,
    run_sql,
    collect_sorted_rows,
)

pytestmark = pytest.mark.parametrize("tables", ["sf0.01", EDGE_CASE_DATASET])

ROUNDED_QUERY_CASES = {
    link_files.pagerank_plain_job: link_files_sql.ROUNDED_PLAIN_RANKS,
    link_files.pagerank_damped_job: link_files_sql.ROUNDED_DAMPED_RANKS,
}


@pytest.fixture
def has_tastes(tables):
    """Return whether the dataset has learnable user preferences. The edge-case ratings are random."""
    return tables != EDGE_CASE_DATASET


@pytest.fixture
def split(folder):
    """Return the training and held-out ratings, each keyed by (user, movie)."""
    rows = collect_sorted_rows(run_sql(learning_sql.SPLIT_RATINGS, folder))
    return [
        {
            (user, movie): rating
            for user, movie, rating, is_held_out in rows
            if is_held_out == split_flag
        }
        for split_flag in (False, True)
    ]


def fraction_true(outcomes) -> float:
    outcomes = list(outcomes)
    assert outcomes
    return sum(outcomes) / len(outcomes)


def total_absolute_error(actual: dict, expected: dict) -> float:
    assert actual.keys() == expected.keys()
    return sum(abs(actual[key] - expected[key]) for key in expected)


@parametrize_queries(*ROUNDED_QUERY_CASES)
def test_rounded_pagerank_matches_sql_within_tolerance(query, result, folder):
    actual, expected = (
        collect_as_dict(table, "page", "page_rank")
        for table in (result, run_sql(ROUNDED_QUERY_CASES[query], folder))
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[page] - rank) <= 0.0005 + 0.001 * rank
        for page, rank in expected.items()
    )
    assert all(rank == round(rank, 4) for rank in actual.values())


@parametrize_queries(link_files.sum_ranks_job)
def test_rank_sums_are_exact_before_rounding(result, folder):
    expected = run_sql(link_files_sql.RANK_SUMS, folder)
    assert_same_rows(
        result.drop_columns("page_rank"), expected.drop_columns("page_rank")
    )
    assert all(
        rank == round(received + retained, 4)
        for _, received, retained, rank in collect_sorted_rows(result)
    )


def assert_similar_pairs_found(
    actual: dict, expected: dict, min_similarity: float, min_recall_similarity: float
):
    assert all(
        a < b and min_similarity <= value <= 1 for (a, b), value in actual.items()
    )
    assert (
        fraction_true(
            (a, b) in actual
            for (a, b), value in expected.items()
            if a < b and (value or 0) >= min_recall_similarity
        )
        >= 0.95
    )
    assert (
        fraction_true(
            abs(value - expected[pair]) <= 0.1 for pair, value in actual.items()
        )
        >= 0.9
    )


@parametrize_queries(similarities.approx_item_cosine)
def test_approx_cosine_similarity_is_within_tolerance(result, folder):
    actual = collect_as_dict(result, PAIR_KEY, "similarity")
    assert_similar_pairs_found(
        actual,
        collect_as_dict(
            run_sql(similarities_sql.COSINES, folder), PAIR_KEY, "similarity"
        ),
        0.3,
        0.4,
    )


@parametrize_queries(similarities.approx_audience_overlap)
def test_approx_jaccard_similarity_is_within_tolerance(result, folder):
    actual = collect_as_dict(result, PAIR_KEY, "overlap")
    assert_similar_pairs_found(
        actual,
        collect_as_dict(
            run_sql(similarities_sql.EXACT_JACCARD_SIMILARITIES, folder),
            PAIR_KEY,
            "overlap",
        ),
        0.2,
        0.3,
    )


@parametrize_queries(similarities.sampled_cooccurrence)
def test_sampled_cooccurrence_is_within_sampling_error(result, folder):
    actual = collect_as_dict(result, PAIR_KEY, "pair_count")
    expected = collect_sorted_rows(
        run_sql(similarities_sql.EXACT_COUNTS_AND_SAMPLING_VARIANCE, folder)
    )
    assert actual.keys() < {(a, b) for a, b, _, _ in expected}
    assert sum(actual.values()) == pytest.approx(
        sum(count for _, _, count, _ in expected), rel=1e-9
    )
    within_tolerance = (
        abs(actual.get((a, b), 0) - count) <= 5 * math.sqrt(variance)
        for a, b, count, variance in expected
    )
    assert fraction_true(within_tolerance) >= 0.95


@parametrize_queries(ranks.approx_pagerank)
def test_approx_pagerank_is_close_to_steady_state(result, folder):
    actual = collect_as_dict(result, "page", "page_rank")
    expected = collect_as_dict(
        run_sql(ranks_sql.STEADY_STATE_RANKS, folder), "page", "page_rank"
    )
    assert min(actual.values()) >= 0 and sum(actual.values()) == pytest.approx(
        1, abs=1e-6
    )
    assert total_absolute_error(actual, expected) <= 0.1
    assert (
        fraction_true(
            abs(actual[page] / rank - 1) <= 0.25
            for page, rank in expected.items()
            if rank >= 10 / len(expected)
        )
        >= 0.95
    )


@parametrize_queries(streams.stream_rank_refresh)
def test_streaming_pagerank_is_close_to_steady_state(result, folder):
    actual = collect_as_dict(result, "page", "page_rank")
    assert min(actual.values()) > 0 and sum(actual.values()) == pytest.approx(
        1, abs=1e-6
    )
    assert (
        total_absolute_error(
            actual,
            collect_as_dict(
                run_sql(streams_sql.STEADY_STATE_RECRAWLED_RANKS, folder),
                "page",
                "page_rank",
            ),
        )
        <= 0.001
    )


@parametrize_queries(ranks.approx_rank_quantiles)
def test_approx_quantiles_are_within_tolerance(result, folder):
    pages = run_sql(ranks_sql.RANKS_AND_DEGREES, folder)
    cutoffs = collect_sorted_rows(result)
    assert len(cutoffs) == 12
    for measure, permille, cutoff in cutoffs:
        values = pages[measure].to_numpy()
        assert np.isclose(values, cutoff, rtol=1e-9, atol=0).any()
        assert (values < cutoff * (1 - 1e-9)).mean() <= permille / 1000 + 0.0005
        assert (values <= cutoff * (1 + 1e-9)).mean() >= permille / 1000 - 0.0005


@parametrize_queries(link_structure.approx_page_supporters)
def test_approx_supporter_counts_are_within_tolerance(result, folder):
    expected = run_sql(link_structure_sql.EXACT_SUPPORTERS, folder)
    assert_same_rows(
        result.drop_columns("supporters"), expected.drop_columns("supporters")
    )
    estimates = collect_as_dict(result, "page", "supporters")
    exact_counts = collect_as_dict(expected, "page", "supporters")
    assert min(estimates.values()) >= 1
    assert (
        fraction_true(
            abs(estimates[page] / count - 1) <= 0.15
            for page, count in exact_counts.items()
        )
        >= 0.95
    )


@parametrize_queries(learning.rating_bias_model)
def test_biases_solve_the_normal_equations(result, split):
    ratings = split[0] | split[1]
    biases, counts = (
        collect_as_dict(result, ("kind", "id"), column)
        for column in ("bias", "rating_count")
    )
    global_mean = np.mean(list(ratings.values()))
    assert biases.pop(("global", "")) == pytest.approx(global_mean) and counts.pop(
        ("global", "")
    ) == len(ratings)
    bias_index = {key: i for i, key in enumerate(biases)}
    normal_matrix = 10 * np.eye(len(bias_index))
    rhs = np.zeros(len(bias_index))
    for (user, movie), rating in ratings.items():
        indices = [bias_index["user", str(user)], bias_index["movie", movie]]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - global_mean
    assert list(counts.values()) == list(normal_matrix.diagonal() - 10)
    np.testing.assert_allclose(
        list(biases.values()), np.linalg.solve(normal_matrix, rhs), atol=0.005
    )


@parametrize_queries(learning.factor_rating_model)
def test_factors_predict_held_out_ratings(result, split, has_tastes):
    train, held_out = split
    assert collect_as_dict(result, RATING_KEY, "rating") == held_out
    labels = result["rating"].to_numpy()
    predictions = result["prediction"].to_numpy()
    assert np.isfinite(predictions).all()
    if has_tastes:
        assert np.linalg.norm(predictions - labels) <= 0.9 * np.linalg.norm(
            np.mean(list(train.values())) - labels
        )


@parametrize_queries(learning.implicit_factor_recommendations)
def test_factor_recommendations_beat_popularity_baseline(result, split, has_tastes):
    train, held_out = split
    recs_by_user = defaultdict(list)
    for user, position, movie, score in collect_sorted_rows(result):
        assert position == len(recs_by_user[user]) + 1 and (user, movie) not in train
        assert math.isfinite(score) and all(
            score <= previous_score for _, previous_score in recs_by_user[user]
        )
        recs_by_user[user].append((movie, score))
    assert recs_by_user.keys() == {user for user, _ in train}

    rating_counts = Counter(movie for _, movie in train)
    popular_movies = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    baseline = {
        user: [movie for movie in popular_movies if (user, movie) not in train][:10]
        for user in recs_by_user
    }
    assert all(
        len(dict(recs_by_user[user])) == len(recs_by_user[user]) == len(baseline[user])
        for user in recs_by_user
    )
    if has_tastes:
        hits = sum(
            (user, movie) in held_out
            for user in recs_by_user
            for movie, _ in recs_by_user[user]
        )
        assert hits >= 1.5 * sum(
            (user, movie) in held_out
            for user in recs_by_user
            for movie in baseline[user]
        )


@parametrize_queries(learning.learned_item_weights)
def test_learned_weights_match_ridge_regression(result, split):
    ratings = split[0] | split[1]
    user_index, movie_index = (
        {key: i for i, key in enumerate(sorted(set(ids)))} for ids in zip(*ratings)
    )
    rating_matrix = np.zeros((len(user_index), len(movie_index)))
    rated_mask = np.zeros((len(user_index), len(movie_index)))
    for (user, movie), rating in ratings.items():
        (
            rating_matrix[user_index[user], movie_index[movie]],
            rated_mask[user_index[user], movie_index[movie]],
        ) = (rating, 1)
    pair_counts, movie_ids, expected = rated_mask.T @ rated_mask, list(movie_index), []
    for a, movie_id in enumerate(movie_ids):
        neighbours = [
            b
            for b in np.argsort(-pair_counts[a], kind="stable")[:21]
            if b != a and pair_counts[a, b]
        ][:20]
        features = rating_matrix[:, neighbours]
        weights = np.linalg.solve(
            features.T @ features + 100 * np.eye(len(neighbours)),
            features.T @ rating_matrix[:, a],
        )
        expected += [
            (movie_id, movie_ids[b], pair_counts[a, b], weight)
            for b, weight in zip(neighbours, weights)
        ]
    actual, expected = collect_sorted_rows(result), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=1e-9, atol=1e-12
    )


@parametrize_queries(learning.calibrate_scores)
def test_calibration_matches_least_squares(result, folder):
    examples = np.array(
        collect_sorted_rows(run_sql(learning_sql.CALIBRATION_EXAMPLES, folder))
    )
    expected = np.linalg.lstsq(
        np.column_stack([np.ones(len(examples)), examples[:, :3]]), examples[:, 3]
    )[0]
    expected_by_term = dict(
        zip(("intercept", "user_mean", "movie_mean", "neighbour_offset"), expected)
    )
    assert collect_as_dict(result, "term", "coefficient") == pytest.approx(
        expected_by_term, rel=1e-9
    )
    assert set(result["examples"].to_pylist()) == {len(examples)}


@parametrize_queries(learning.movie_clusters)
def test_clusters_have_high_modularity(result, folder, has_tastes):
    counts = collect_as_dict(
        run_sql(streams_sql.COOCCURRENCE_COUNTS, folder), PAIR_KEY, "pair_count"
    )
    rows = collect_sorted_rows(result)
    assert [movie for movie, _, _ in rows] == sorted({a for a, _ in counts})
    cluster_by_movie = {movie: cluster_id for movie, cluster_id, _ in rows}
    members = defaultdict(list)
    for movie, cluster_id in cluster_by_movie.items():
        members[cluster_id].append(movie)
    assert all(
        (cluster_id, size) == (min(members[cluster_id]), len(members[cluster_id]))
        for _, cluster_id, size in rows
    )
    intra_cluster_weight, degrees = 0, Counter()
    for (a, b), count in counts.items():
        if a != b:
            intra_cluster_weight += count * (cluster_by_movie[a] == cluster_by_movie[b])
            degrees[cluster_by_movie[a]] += count
    if has_tastes:
        assert (
            intra_cluster_weight / degrees.total()
            - sum((degree / degrees.total()) ** 2 for degree in degrees.values())
            >= 0.4
        )


@parametrize_queries(learning.movie_embeddings)
def test_nearest_embedding_neighbours_cooccur(result, folder, has_tastes):
    counts = collect_as_dict(
        run_sql(streams_sql.COOCCURRENCE_COUNTS, folder), PAIR_KEY, "pair_count"
    )
    embeddings = collect_as_dict(result, "movie_id", "embedding")
    assert embeddings.keys() == {a for a, _ in counts}
    movies = list(embeddings)
    vectors = np.array(list(embeddings.values()))
    neighbours = (vectors @ vectors.T - 2 * np.eye(len(movies))).argmax(axis=1)
    assert np.isfinite(vectors).all()
    if has_tastes:
        assert len(counts) / len(movies) ** 2 < 0.2
        assert (
            fraction_true(
                (movie, movies[neighbour]) in counts
                for movie, neighbour in zip(movies, neighbours)
            )
            >= 0.8
        )
