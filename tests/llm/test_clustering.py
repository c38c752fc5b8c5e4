import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.clustering import (
    lower_bound_decrements,
    cluster_vectors,
    max_distance_decrease,
)
from airledger.llm.queries import embedding_clusters, read_corpus_table
from tests.llm.support import write_embeddings, make_vectors_df, add_conflicting_columns
from tests.support import collect_sorted_rows


def reference_kmeans(
    vectors: dict[int, list[int]], k: int, rounds: int
) -> tuple[dict, np.ndarray]:
    """Run brute-force k-means and return (cluster, squared distance) by ID, plus the centroids."""
    shuffled_ids = sorted(
        vectors, key=lambda vec_id: hashlib.sha256(f"1:{vec_id}".encode()).hexdigest()
    )
    centroids = np.array([vectors[vec_id] for vec_id in shuffled_ids[:k]])
    points = np.array([*vectors.values()])
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        for cluster in set(labels) if iteration < rounds else ():
            centroids[cluster] = points[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    return dict(zip(vectors, zip(labels, distances.min(axis=1)))), centroids


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 4), st.sampled_from([0, 0.3, 1, 3, 30]))
def test_distance_decrease_is_bounded_for_all_points_within_radius(
    seed, dimension, radius
):
    rng = np.random.default_rng(seed)
    center, old_centroid, new_centroid = rng.integers(-6, 7, (3, dimension)).astype(
        float
    )
    directions = rng.standard_normal((3000, dimension))
    lengths = radius * rng.uniform(0, 2, (3000, 1)).clip(max=1)
    points = center + lengths * directions / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    decreases = np.linalg.norm(points - old_centroid, axis=1) - np.linalg.norm(
        points - new_centroid, axis=1
    )
    (bound,) = max_distance_decrease(
        center[None], np.array([float(radius)]), old_centroid, new_centroid
    )
    assert (
        decreases.max() - 1e-9
        <= bound
        <= np.linalg.norm(new_centroid - old_centroid) + 1e-9
    )


def test_decrement_is_less_than_centroid_shift_for_tangential_or_outward_moves():
    old_centroids = np.array([[0, 0], [100, 0]])
    radii = np.array([5.0, 5.0])
    inward, tangential, outward = (
        lower_bound_decrements(old_centroids, np.array([[0, 0], new_centroid]), radii)[
            0
        ]
        for new_centroid in ([90, 0], [100, 10], [110, 0])
    )
    assert (
        inward == pytest.approx(10, abs=1e-3) and abs(tangential) < 0.1 and outward < 0
    )


@pytest.mark.parametrize(
    "spread, noise, dimension", [(300, 25, 3), (0, 2, 2), (2**26, 9, 8)]
)
def test_clustering_matches_brute_force_kmeans(spark, spread, noise, dimension):
    rng = np.random.default_rng(spread)
    centers = rng.integers(-spread, spread + 1, (8, dimension))
    points = centers[rng.integers(0, 8, 900)] + rng.integers(
        -noise, noise + 1, (900, dimension)
    )
    points[:300] = points[0]
    expected, centroids = reference_kmeans(
        dict(enumerate(points.tolist())), k=8, rounds=5
    )

    result = cluster_vectors(
        make_vectors_df(spark, points.tolist()), dimension, k=8, rounds=5
    )
    assert collect_sorted_rows(result.members) == [
        (vec_id, *assignment) for vec_id, assignment in expected.items()
    ]
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids.tolist())
    )
    assert result.scanned[0] == 900 and (not spread or result.scanned[-1] < 600)


def test_embedding_clusters_matches_reference_assignments_and_digests(
    spark, small_tables
):
    rows = read_corpus_table(spark, small_tables, "embeddings").collect()
    vectors = {
        row.vec_id: [int(np.floor(64 * x)) for x in row.embedding] for row in rows
    }
    assignments, centroids = reference_kmeans(vectors, k=16, rounds=3)
    inertias = [
        sum(d for c, d in assignments.values() if c == cluster) for cluster in range(16)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids
    ]
    assert collect_sorted_rows(embedding_clusters(spark, small_tables)) == [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, (cluster, distance) in sorted(assignments.items())
    ]


def test_embedding_clusters_drops_malformed_and_non_finite_vectors(spark, tmp_path):
    valid_vector = [-0.01] * 64
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        [*valid_vector, 0.0],
        *([x, *valid_vector[1:]] for x in (None, np.nan, -np.inf)),
    ]
    data_dir = write_embeddings(
        spark, tmp_path, [valid_vector, valid_vector, *invalid_vectors]
    )
    digest = hashlib.sha256(",".join(["-1"] * 64).encode()).hexdigest()
    assert collect_sorted_rows(embedding_clusters(spark, data_dir)) == [
        (n, 0, 0, 0, 0, digest) for n in (0, 1)
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, [[0], [0], [9], None], [1, 1, None, 2])
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'extra' AS Cluster", "'extra' AS lower", "1 AS tallies"
    )
    result = cluster_vectors(vectors_df, dimension=1, rounds=1)
    assert collect_sorted_rows(result.members, "vec_id", "cluster", "row", "lower") == [
        (None, 2, "extra", "extra"),
        (1, 0, "extra", "extra"),
        (1, 0, "extra", "extra"),
    ]
    assert collect_sorted_rows(result.clusters, "cluster", "size") == [
        (0, 2),
        (1, 0),
        (2, 1),
    ]
    empty_result = cluster_vectors(vectors_df.limit(0), dimension=1)
    assert empty_result.members.dtypes == result.members.dtypes
    assert empty_result.members.isEmpty() and empty_result.clusters.isEmpty()
