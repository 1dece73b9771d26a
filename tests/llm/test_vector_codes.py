import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tastegraph.llm import queries, vector_codes
from tastegraph.llm.ball_tree import BallTree, Codebook, assign_anchors
from tastegraph.llm.vector_codes import Codebooks, compress_vectors
from tastegraph.session import settings
from tests.llm.corpus import sample, table, add_duplicate_and_null_ids
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    collect_as_dict,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_vector_codes(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*sorted(rows))
    padded_dim = 4 * math.ceil(max(map(len, vectors)) / 4)
    fixed_point = np.array(
        [
            [math.floor(1024 * x) for x in vector] + [0] * (padded_dim - len(vector))
            for vector in vectors
        ]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(fixed_point, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for centroid_id in set(nearest):
                centroids[centroid_id] = (
                    points[nearest == centroid_id].sum(axis=0)
                    // (nearest == centroid_id).sum()
                )
        codebooks += centroids.ravel().tolist()
        codes.append(squared_distances(points, centroids).argmin(axis=1).tolist())
        errors += squared_distances(points, centroids).min(axis=1)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    encoded_rows = zip(ids, zip(*codes), errors, labels)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


grid_points_strategy = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=60
).map(np.array)


@trials(deadline=None, max_examples=300)
@given(
    grid_points_strategy,
    grid_points_strategy,
    st.integers(1, 5),
    st.sampled_from([0, 38_000_000, 10**8, 10**9]),
)
def test_ball_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    points, centroids, leaf_size, offset
):
    distances = squared_distances(points, centroids)
    tree = BallTree.from_bytes(BallTree.build(points + offset, leaf_size).to_bytes())
    nearest, errors = tree.assign(Codebook(centroids + offset))
    assert np.array_equal(nearest, distances.argmin(axis=1)) and np.array_equal(
        errors, distances.min(axis=1)
    )
    points_with_counts = np.column_stack([points + offset, np.ones(len(points), int)])
    expected = [
        points_with_counts[nearest == centroid_id].sum(axis=0)
        for centroid_id in range(len(centroids))
    ]
    assert np.array_equal(tree.totals(Codebook(centroids + offset)), expected)


def test_anchors_recover_clusters_and_each_subtree_maps_to_one_centroid():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 16))
    cluster_ids = rng.integers(0, 20, 5000)
    points = centroids[cluster_ids] + rng.integers(-20, 20, (5000, 16))
    assert len(set(zip(cluster_ids, assign_anchors(points, 20)))) == 20
    tree = BallTree.build(points)
    assignments = list(tree.claims(Codebook(centroids)))
    assert len(assignments) == 20 < len(tree.radii) / 10 and all(
        len(candidates) == 1 for _, candidates in assignments
    )


def test_matches_reference_on_sample_vectors(spark):
    expected = reference_vector_codes(
        sample("embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_sorted_rows(queries.vector_codes(spark, get_data_dir("sf0.01")))
        == expected
    )


@pytest.mark.parametrize("count", [3, 900])
def test_handles_duplicates_ties_and_ragged_or_invalid_vectors(spark, tmp_path, count):
    rng = np.random.default_rng(2)
    vectors = [
        [],
        [0.3],
        *[[-0.0005] * 11] * (count // 3),
        *(rng.integers(-5, 5, (count, 11)) / 700).tolist(),
    ]
    rows = [
        (vec_id, vector, vec_id % 3 or None)
        for vec_id, vector in zip(rng.permutation(len(vectors)).tolist(), vectors)
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [1.0, None], 1),
        (-3, [math.nan] * 99, 1),
        (-4, [-math.inf], None),
    ]
    table(
        spark, invalid_rows + add_duplicate_and_null_ids(rows), VECTORS_SCHEMA
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(
            queries.vector_codes(spark, str(tmp_path))
        ) == reference_vector_codes(rows)


def test_reloaded_codebooks_reproduce_codes_and_reconstruction_error(spark, tmp_path):
    values = np.random.default_rng(3).normal(size=(200, 6))
    vectors = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(values.tolist())],
        VECTORS_SCHEMA,
    )
    codebooks, codes = compress_vectors(
        vectors, parts=3, entries=16, rounds=2, scale=100
    )
    codebooks.save(spark, f"{tmp_path}/codebooks")
    loaded = Codebooks.load(spark, f"{tmp_path}/codebooks")
    assert collect_sorted_rows(loaded.encode(vectors)) == collect_sorted_rows(codes)
    decoded = np.array(
        [vector for _, vector in collect_sorted_rows(loaded.decode(codes))]
    )
    errors = ((np.floor(100 * decoded) - np.floor(100 * values)) ** 2).sum(axis=1)
    assert collect_as_dict(codes, "vec_id", "error") == dict(enumerate(errors))
    with pytest.raises(ValueError, match="up to 6 components"):
        loaded.encode(table(spark, [(1, [0.0] * 7, 0)], VECTORS_SCHEMA))


def test_passthrough_columns_of_any_name_stay_aligned_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_CELLS", 28)
    values = np.random.default_rng(4).normal(size=(150, 4)).tolist()
    rows = [
        (vec_id, vector, f"site {vec_id}" if vec_id % 5 else None, [vec_id], "stale")
        for vec_id, vector in enumerate(values)
    ]
    schema = "vec_id bigint, embedding array<double>, url string, kept array<int>, code string"
    vectors = table(spark, rows, schema).withColumnRenamed("url", "page.url")
    codebooks, codes = compress_vectors(
        vectors, entries=8, rounds=1, keep=["page.url", "kept", "code", "embedding"]
    )
    assert codes.columns == ["vec_id", "page.url", "kept", "embedding", "code", "error"]
    baseline = collect_sorted_rows(codebooks.encode(vectors))
    assert collect_sorted_rows(codes) == [
        (vec_id, url, kept, vector, *baseline[vec_id][1:])
        for vec_id, vector, url, kept, _ in rows
    ]


def test_handles_empty_input_and_rejects_components_too_large_for_exact_arithmetic(
    spark,
):
    codebooks, codes = compress_vectors(table(spark, [], VECTORS_SCHEMA))
    assert codebooks.entries.size == 0 and collect_sorted_rows(codes) == []
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(table(spark, [(1, [1e300], 0)], VECTORS_SCHEMA))
