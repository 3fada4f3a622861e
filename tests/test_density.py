"""Test radius searches and DBSCAN against brute-force pairwise distances."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.support import assert_rows, collect_records, collect_rows, stored
from topicmill.jobs import density
from topicmill.kernels.graphs import sparsify_edges
from topicmill.operators import plane, plane_dbscan
from topicmill.operators.components import connected_components


def create_points_df(spark, matrix: np.ndarray):
    rows = [(n, *point) for n, point in enumerate(matrix.tolist())]
    return spark.createDataFrame(rows, "point_id long, x double, y double")


def expected_vector_pairs(tables) -> list[tuple]:
    ids, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    points, first_idx, counts = np.unique(
        matrix + 0, axis=0, return_index=True, return_counts=True
    )
    return [
        (
            ids[first_idx[a]],
            ids[first_idx[b]],
            counts[a],
            counts[b],
            np.linalg.norm(points[a] - points[b]),
        )
        for a, neighbors in enumerate(plain.neighbors(points, 0.5))
        for b in neighbors
        if first_idx[a] < first_idx[b]
    ]


@pytest.fixture(scope="module")
def hard_points() -> np.ndarray:
    """Return dense clusters, diagonal bands spaced just under and over the radius, and huge coordinates."""
    rng = np.random.default_rng(5)
    line_points = rng.uniform(0, 0.6, (3, 120, 1)) * [0.8, 0.6]
    bands = line_points + np.array([0, 0.1999, 0.4001])[:, None, None] * [-0.6, 0.8]
    return np.vstack(
        [
            *bands,
            rng.normal([3, 3], 0.1, (300, 2)),
            rng.normal([-3, -3], 1e-9, (200, 2)),
            [[-3.2, -3.0]],
            np.tile([1e19, -1e19], (12, 1)),
            [[1e19 + 2048, -1e19], [1e100, 0.0]],
        ]
    )


def test_point_roles(spark, tables):
    expected = plain.point_roles(*plain.load_valid_vectors(tables, "plane_points", 2))
    assert_rows(density.dbscan_point_roles(spark, tables.path), expected)


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    line_points = np.array([[x, 0.0] for x in (0, 1, 2, 3, 6, 9, 10, 11, 12, 30)])
    rows = collect_records(
        plane_dbscan.cluster(create_points_df(spark, line_points), 3.0, 4), "point_id"
    )
    assert [row["cluster_id"] for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def test_neighbor_counts_are_exact_in_dense_cells(spark, hard_points, monkeypatch):
    monkeypatch.setattr(plane, "CROWDED_CELL", 40)
    result = plane.neighbor_counts(create_points_df(spark, hard_points), 0.2)
    expected = list(enumerate(map(len, plain.neighbors(hard_points, 0.2))))
    assert_rows(result.select("point_id", "n_neighbors"), expected)


def tenth_neighbor_distances(ids, matrix: np.ndarray) -> list[tuple]:
    return [
        (n, np.partition(plain.distances(matrix, point), 9)[9])
        for n, point in zip(ids, matrix)
    ]


def test_core_distances(spark, tables):
    expected = tenth_neighbor_distances(
        *plain.load_valid_vectors(tables, "plane_points", 2)
    )
    assert_rows(density.dbscan_k_distance(spark, tables.path), expected)


def test_core_distances_at_extreme_scales(spark, hard_points):
    result = plane.core_distances(create_points_df(spark, hard_points), 10)
    expected = tenth_neighbor_distances(range(len(hard_points)), hard_points)
    assert sorted(collect_rows(result.select("point_id", "core_distance"))) == expected


def test_outlier_core_distance_uses_bounded_candidate_set(spark, monkeypatch):
    max_counts = []
    find_candidates = plane.nearest_candidates

    def count_candidates(*args):
        max_counts.extend(
            find_candidates(*args)
            .groupBy("x", "y")
            .count()
            .groupBy()
            .max("count")
            .first()
        )
        return find_candidates(*args)

    monkeypatch.setattr(plane, "nearest_candidates", count_candidates)
    matrix = np.vstack(
        [np.random.default_rng(2).normal(size=(20_000, 2)), [[4000, -3000]]]
    )
    outlier = (
        plane.core_distances(create_points_df(spark, matrix), 10)
        .filter("point_id = 20000")
        .first()
    )
    assert outlier.core_distance == np.sort(plain.distances(matrix, matrix[-1]))[9]
    assert max_counts[0] < 300


def test_core_distance_is_null_with_too_few_points(spark):
    result = plane.core_distances(create_points_df(spark, np.eye(9, 2)), 10)
    assert collect_rows(result.select("core_distance")) == [(None,)] * 9


def test_dbscan_quality_metrics_on_standardized_points(spark, tables, tmp_path):
    ids, matrix = plain.load_valid_vectors(tables, "plane_points", 2)
    scaled = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    roles = plain.point_roles(ids, scaled)
    _, clusters, role_names = zip(*roles)
    classes = {
        n: label for n, _, label in tables.rows("plane_points") if label is not None
    }
    expected = {
        "n_points": len(ids),
        "n_clusters": max(clusters) + 1,
        "n_core": role_names.count("core"),
        "n_noise": role_names.count("noise"),
        **plain.indices(*zip(*((classes[n], c) for n, c, _ in roles if n in classes))),
    }
    result = (
        density.points_dbscan_quality(spark, tables.path, str(tmp_path))
        .first()
        .asDict()
    )
    mean_silhouette = plain.silhouettes(scaled, clusters).mean()
    assert result.pop("silhouette") == pytest.approx(mean_silhouette, abs=0.005)
    assert result == pytest.approx(expected, abs=1e-9)
    saved_rows = stored(tmp_path / "points", "point_id")
    assert [
        (row["point_id"], row["cluster_id"], row["point_role"]) for row in saved_rows
    ] == roles


def test_vector_pairs(spark, tables):
    assert_rows(
        density.radius_pairs_vectors(spark, tables.path), expected_vector_pairs(tables)
    )


def test_approximate_vector_pairs_have_high_recall_and_no_false_positives(
    spark, tables
):
    expected = {pair[:2]: pair[4] for pair in expected_vector_pairs(tables)}
    actual = collect_rows(density.approx_radius_pairs(spark, tables.path))
    assert len({pair[:2] for pair in actual}) == len(actual) >= 0.95 * len(expected)
    assert [pair[2] for pair in actual] == pytest.approx(
        [expected[pair[:2]] for pair in actual]
    )


def test_vector_dbscan(spark, tables):
    ids, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    expected = zip(ids, *plain.dbscan(plain.neighbors(matrix, 0.5)))
    assert_rows(density.dbscan_vectors(spark, tables.path), list(expected))


@settings(deadline=None, max_examples=100, database=None)
@given(st.integers(0, 10**6), st.integers(1, 6))
def test_sparsifying_edge_partitions_preserves_dbscan_clusters(seed, min_points):
    rng = np.random.default_rng(seed)
    neighbor_lists = plain.neighbors(rng.normal(size=(120, 2)) ** 3, 0.4)
    edges = np.array(
        [
            (a, b)
            for a, neighbors in enumerate(neighbor_lists)
            for b in neighbors
            if a < b
        ]
    )
    adjacency = np.eye(120, dtype=bool)
    for partition in np.array_split(rng.permutation(edges), 2):
        adjacency[sparsify_edges(*partition.T, 120, min_points)] = True
    sparsified = [np.flatnonzero(row) for row in adjacency | adjacency.T]
    assert plain.dbscan(sparsified, min_points) == plain.dbscan(
        neighbor_lists, min_points
    )


@pytest.mark.parametrize("max_edges", [10**6, 150])
def test_connected_components_of_long_chain_and_star_graphs(spark, max_edges):
    rng = np.random.default_rng(4)
    chain = rng.permutation(1500)
    edges = [*zip(chain, chain[1:]), *((2500, n) for n in range(2000, 2500)), (-7, -7)]
    edges_df = spark.createDataFrame(
        rng.permutation(edges).tolist(), "src long, dst long"
    )
    expected = (
        [(n, 0) for n in range(1500)]
        + [(n, 2000) for n in range(2000, 2501)]
        + [(-7, -7)]
    )
    assert_rows(connected_components(edges_df, max_edges), expected)
