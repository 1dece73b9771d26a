import math

import numpy as np

from tastegraph.llm import embedding_dedup, queries
from tastegraph.llm.embedding_dedup import (
    CrossPolytope,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tastegraph.llm.queries_sql import VECTOR_CLASSES
from tastegraph.session import settings
from tests.llm.corpus import (
    run_corpus_sql,
    reference_connected_components,
    sample,
    table,
    add_duplicate_and_null_ids,
)
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    collect_as_dict,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def reference_embedding_dedup(rows: list[tuple]) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    h2 = [[1, 1], [1, -1]]
    assert np.array_equal(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))


def test_matches_reference_on_sample_embeddings(spark):
    expected = reference_embedding_dedup(sample("embeddings", "vec_id", "embedding"))
    assert (
        collect_sorted_rows(queries.embedding_dedup(spark, get_data_dir("sf0.01")))
        == expected
        == run_corpus_sql(VECTOR_CLASSES)
    )


def test_counts_near_and_exact_duplicates_once_across_tiles(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(200, 48))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 120, axis=0), 0.993, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            np.repeat(cluster[:2], 60, axis=0),
            7 * rotate_vectors(base_vectors[1:40], 0.99, rng),
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(
            find_near_duplicate_vectors(
                table(spark, add_duplicate_and_null_ids(rows), VECTORS_SCHEMA)
            )
        ) == reference_embedding_dedup(rows)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    rows = list(
        enumerate(
            rotate_vectors(
                np.repeat(rng.normal(size=(1, 48)), 1000, axis=0), 0.999, rng
            ).tolist()
        )
    )

    def tiles_spy(members_df):
        tile_row_counts.append(original_tiles(members_df).count())
        return original_tiles(members_df)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA))
        )
    assert actual == [(vec_id, 999, 0, vec_id == 0) for vec_id in range(1000)]
    assert tile_row_counts == [0]


def test_preserves_edges_between_cliques_and_to_nearby_vectors(spark):
    rng = np.random.default_rng(6)
    base_vector = rng.normal(size=(1, 48))
    cluster_specs = [
        (base_vector, 150, 0.998),
        (base_vector, 30, 0.98),
        (base_vector, 20, 0.9),
        (rotate_vectors(base_vector, 0.97, rng), 60, 0.9995),
    ]
    vectors = np.vstack(
        [
            rotate_vectors(np.repeat(centre, count, axis=0), cosine, rng)
            for centre, count, cosine in cluster_specs
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    with settings(spark, LARGE_SCALE_CONF):
        result_df = find_near_duplicate_vectors(
            table(spark, rows, VECTORS_SCHEMA), recall=1 - 1e-7
        )
    assert collect_sorted_rows(result_df) == reference_embedding_dedup(rows)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:1000], 0.950001, rng),
            rotate_vectors(base_vectors[1000:], 0.949999, rng),
        ]
    )
    link_counts = collect_as_dict(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
        ),
        "vec_id",
        "n_links",
    )
    assert (
        0.99
        <= np.mean([link_counts[vec_id] for vec_id in range(1000)])
        <= max(link_counts.values())
        == 1
    )
    assert not any(link_counts[vec_id] for vec_id in range(1000, 1500))


def make_anisotropic_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate independent vectors with a pairwise cosine similarity of about 0.7."""
    return rotate_vectors(np.ones((count, 64)), math.sqrt(0.7), rng)


def test_comparisons_scale_subquadratically_on_anisotropic_vectors():
    rng = np.random.default_rng(7)
    comparison_counts = []
    for count in (4000, 20_000):
        vectors = make_anisotropic_vectors(count, rng)
        buckets = CrossPolytope.tuned(count, 0.95, 0.999, [vectors[:1024]]).buckets(
            vectors
        )
        primary_buckets = np.sort(buckets[..., 0], axis=None)
        probe_buckets = np.sort(buckets, axis=None)
        comparison_counts.append(
            (
                primary_buckets.searchsorted(probe_buckets, "right")
                - primary_buckets.searchsorted(probe_buckets)
            ).sum()
        )
    assert comparison_counts[1] < min(10 * comparison_counts[0], 0.1 * 20_000**2 / 2)


def test_high_recall_on_anisotropic_vectors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    hash_families = []
    original_search = embedding_dedup._search

    def search_spy(distinct_vectors, hash_family, threshold):
        hash_families.append(hash_family)
        return original_search(distinct_vectors, hash_family, threshold)

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    base_vectors = make_anisotropic_vectors(1500, rng)
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors[:1000], 0.950001, rng)]
    )
    link_counts = collect_as_dict(
        find_near_duplicate_vectors(
            table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
        ),
        "vec_id",
        "n_links",
    )
    assert (
        0.99
        <= np.mean([link_counts[vec_id] for vec_id in range(1000)])
        <= max(link_counts.values())
        == 1
    )
    assert (
        hash_families[0].hashes > CrossPolytope.tuned(len(vectors), 0.95, 0.999).hashes
    )


def test_tuning_uses_more_hashes_and_tables_for_larger_inputs():
    small, large = (
        CrossPolytope.tuned(count, 0.95, 0.999) for count in (10**4, 10**11)
    )
    assert small.hashes < large.hashes and small.tables < large.tables
    assert large.buckets(np.eye(3)).min() >= 0


def test_handles_invalid_vectors_mixed_dimensions_and_empty_table(spark):
    rows = list(
        enumerate(
            [
                *INVALID_EMBEDDINGS,
                *INVALID_EMBEDDINGS,
                [1.0, 2.0, 0.0],
                [1.0, 2.0],
                [1e300, 2e300],
            ]
        )
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA))
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id in range(13)),
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA))
        )
        == []
    )
