import numpy as np
import pytest
from tastegraph.operators.ratings import RATING_KEY, get_latest_ratings
from tastegraph.plans import recommendations
from tastegraph.session import settings
from tastegraph.sources.tables import read_table
from tests.support import get_data_dir, collect_sorted_rows


def assert_matches_dense_cosines(result, log, num_neighbours: int) -> None:
    ratings = collect_sorted_rows(get_latest_ratings(log).select(*RATING_KEY, "rating"))
    users, movies = (sorted({row[axis] for row in ratings}) for axis in (0, 1))
    user_to_row, movie_to_col = (
        {key: i for i, key in enumerate(keys)} for keys in (users, movies)
    )
    rating_matrix = np.zeros((len(users), len(movies)))
    is_rated = np.zeros((len(users), len(movies)), dtype=bool)
    for user, movie, rating in ratings:
        (
            rating_matrix[user_to_row[user], movie_to_col[movie]],
            is_rated[user_to_row[user], movie_to_col[movie]],
        ) = (rating, True)
    norms = np.linalg.norm(rating_matrix, axis=1).clip(1e-9)
    cosines = (
        rating_matrix
        @ rating_matrix.T
        / np.outer(norms, norms)
        * ~np.eye(len(users), dtype=bool)
    )

    total_similarity = 0
    rows = collect_sorted_rows(result)
    assert [row[0] for row in rows] == users
    for user_index, (_, neighbour_ids, recommended, scores) in enumerate(rows):
        neighbour_indices = [user_to_row[neighbour] for neighbour in neighbour_ids]
        weights = cosines[user_index, neighbour_indices]
        assert (
            neighbour_ids == sorted(set(neighbour_ids))
            and len(neighbour_ids)
            == min(num_neighbours, (cosines[user_index] > 0).sum())
            and all(weights > 0)
        )
        candidates = np.flatnonzero(
            is_rated[neighbour_indices].any(axis=0) & ~is_rated[user_index]
        )
        weighted_means = (
            weights
            @ rating_matrix[neighbour_indices][:, candidates]
            / (weights.sum() or 1)
        )
        top_indices = np.argsort(-weighted_means.round(9), kind="stable")[:3]
        assert recommended == [
            movies[movie_index] for movie_index in candidates[top_indices]
        ] and scores == pytest.approx(weighted_means[top_indices])
        total_similarity += weights.sum()
    assert total_similarity >= 0.9 * np.sort(cosines.clip(0))[:, -num_neighbours:].sum()


def test_user_cf_matches_dense_cosines_on_sample_data(spark):
    log = read_table(spark, get_data_dir("sf0.01"), "ratings")
    assert_matches_dense_cosines(
        recommendations.user_cf_job(spark, get_data_dir("sf0.01")), log, 20
    )
