"""Tests for k-means and silhouette scores on dense vectors."""

import numpy as np
import pytest

from tests import plain
from tests.support import (
    Tables,
    assert_rows,
    collect_records,
    collect_rows,
    stored,
    summary,
)
from topicmill.jobs import vectors
from topicmill.operators import kmeans, silhouette


def nearest(matrix: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = (
        np.array([plain.distances(matrix, center) for center in centers]) ** 2
    )
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def load_saved_model(tables) -> tuple[np.ndarray, list[int], np.ndarray]:
    _, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    return matrix, *plain.load_valid_vectors(tables, "saved_centers", 100)


def expected_refined_centers(
    tables, n_iter: int = 20
) -> tuple[np.ndarray, list[tuple]]:
    matrix, ids, centers = load_saved_model(tables)
    for _ in range(n_iter):
        labels, _ = nearest(matrix, centers)
        for cluster in set(labels):
            centers[cluster] = matrix[labels == cluster].mean(axis=0)
    sizes = np.bincount(labels, minlength=len(ids))
    return centers, [
        (ids[c], dim, x, sizes[c]) for (c, dim), x in np.ndenumerate(centers)
    ]


def create_clustered_df(spark, matrix: np.ndarray, clusters=None):
    clusters = np.zeros(len(matrix), int) if clusters is None else np.array(clusters)
    rows = list(zip(range(len(matrix)), clusters.tolist(), matrix.tolist()))
    return spark.createDataFrame(rows, "doc_id long, cluster long, vec array<double>")


def test_refine_centers_matches_reference_lloyd_iterations(spark, tables, tmp_path):
    result = vectors.kmeans_refine_centers(spark, tables.path, str(tmp_path))
    assert_rows(result, expected_refined_centers(tables)[1])


def test_refine_centers_above_broadcast_limit(spark, built):
    spark.conf.set("spark.topicmill.broadcastBytes", "4000")
    try:
        result = vectors.kmeans_refine_centers(spark, built.path, max_iter=2)
        assert_rows(result, expected_refined_centers(built, 2)[1])
    finally:
        spark.conf.unset("spark.topicmill.broadcastBytes")


def test_refine_centers_returns_empty_without_saved_centers(spark, tmp_path):
    input_tables = Tables.write(
        tmp_path, stored_vectors=[(0, [0.0] * 100)], saved_centers=[]
    )
    assert vectors.kmeans_refine_centers(spark, input_tables.path).isEmpty()


def test_kmeans_fit(spark, tables, tmp_path):
    ids, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    rows = collect_records(
        vectors.kmeans_fit(spark, tables.path, str(tmp_path)), "doc_id"
    )
    plain.assert_kmeans_result(matrix, rows, 20)
    centers = np.array(
        [row["vec"] for row in stored(tmp_path / "centers", "center_id")]
    )
    labels, sq_distances = nearest(matrix, centers)
    assert_rows(
        [tuple(row.values()) for row in rows], list(zip(ids, labels, sq_distances))
    )
    assert summary(tmp_path)["cost"] == pytest.approx(sq_distances.sum())
    assert (
        sq_distances.sum()
        <= 1.05 * nearest(matrix, expected_refined_centers(tables)[0])[1].sum()
    )
    n_invalid = len(tables.rows("stored_vectors")) - len(ids)
    assert len(stored(tmp_path / "broken", "doc_id")) == n_invalid


def test_kmeans_finds_small_distant_clusters(spark):
    rng = np.random.default_rng(0)
    outliers = np.repeat(rng.normal(0, 30, (15, 8)), 4, axis=0)
    matrix = rng.permutation(np.vstack([rng.normal(0, 0.4, (60_000, 8)), outliers]))
    best_cost = min(plain.kmeans_cost(matrix, 20, seed) for seed in range(10))
    assert (
        kmeans.fit(create_clustered_df(spark, matrix), 20, n_starts=2).cost
        <= 1.05 * best_cost
    )


def test_kmeans_runs_exactly_max_iter_iterations(spark):
    matrix = np.random.default_rng(1).uniform(size=(3000, 6))
    centers = {}
    for max_iter in (1, 3):
        model = kmeans.fit(
            create_clustered_df(spark, matrix),
            8,
            stopping=kmeans.StoppingCriteria(max_iter, 0, 0),
        )
        assert model.n_passes == max_iter
        rows = collect_records(model.dense_centers(6), "center_id")
        centers[max_iter] = np.array([row["vec"] for row in rows])
    expected = centers[1]
    for _ in range(2):
        labels, _ = nearest(matrix, expected)
        expected = np.array(
            [matrix[labels == cluster].mean(axis=0) for cluster in range(8)]
        )
    assert expected == pytest.approx(centers[3]) and expected != pytest.approx(
        centers[1]
    )


def test_kmeans_avoids_empty_clusters_with_duplicate_points(spark):
    points = create_clustered_df(
        spark, np.array([[1.0, 1.0]] * 3000 + [[2.0, n] for n in range(4)])
    )
    for k, n_nonempty in ((5, 5), (7, 5)):
        model = kmeans.fit(points, k)
        assert (
            model.assign(points).select("cluster_id").distinct().count() == n_nonempty
        )
        assert model.cost == 0


def test_elbow_sweep(spark, tables, tmp_path):
    _, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    rows = collect_records(
        vectors.kmeans_elbow_sweep(spark, tables.path, str(tmp_path)), "k"
    )
    ks = [row["k"] for row in rows]
    costs = [row["cost"] for row in rows]
    assert ks == [1, 5, 10, 15, 20, 25, 30] and costs == sorted(costs, reverse=True)
    elbow_index = np.argmax(np.interp(ks, [1, 30], [costs[0], costs[-1]]) - costs)
    saved_centers = stored(tmp_path / "centers", "center_id")
    for i, row in enumerate(rows):
        centers = np.array(
            [center["vec"] for center in saved_centers if center["k"] == row["k"]]
        )
        assert (len(centers), row["n_docs"]) == (row["k"], len(matrix))
        assert row["is_elbow"] == (i == elbow_index)
        assert row["cost"] == pytest.approx(nearest(matrix, centers)[1].sum())
        best_cost = min(plain.kmeans_cost(matrix, row["k"], seed) for seed in range(10))
        assert row["cost"] <= 1.15 * best_cost
        assert row["total_ss"] == pytest.approx(
            matrix.var(axis=0).sum() * len(matrix), rel=1e-9
        )
    assert (
        costs[4] <= 1.15 * nearest(matrix, expected_refined_centers(tables)[0])[1].sum()
    )


def test_seed_stability(spark, tables):
    ids, matrix = plain.load_valid_vectors(tables, "stored_vectors", 100)
    rows = collect_records(
        vectors.kmeans_seed_stability(spark, tables.path), "seed", "doc_id"
    )
    runs = np.array([row["cluster_id"] for row in rows]).reshape(5, -1)
    costs, nearest_center_rates = zip(*(plain.scatter(matrix, run) for run in runs))
    assert min(nearest_center_rates) >= 0.95 and all(
        set(run) == set(range(10)) for run in runs
    )
    ari = [plain.indices(runs[np.argmin(costs)], run)["adjusted_rand"] for run in runs]
    assert_rows(
        [tuple(row.values()) for row in rows],
        [
            (s + 1, ids[n], cluster, costs[s], ari[s])
            for (s, n), cluster in np.ndenumerate(runs)
        ],
    )


def test_exact_and_approx_silhouette_match_reference(spark, tables):
    matrix, ids, centers = load_saved_model(tables)
    labels, _ = nearest(matrix, centers)
    scores = plain.silhouettes(matrix, labels)
    expected = [
        (ids[c], sum(labels == c), scores[labels == c].mean(), scores.mean())
        for c in set(labels)
    ]
    assert_rows(vectors.silhouette(spark, tables.path), expected)
    assert collect_rows(vectors.approx_silhouette(spark, tables.path)) == [
        (len(matrix), len(expected), pytest.approx(scores.mean(), abs=0.01))
    ]


def test_silhouette_does_not_square_distances(spark):
    matrix = np.array([[0, 0], [1, 0], [0, 2], [5, 5], [6, 5], [9, 9]], float)
    result = silhouette.compute_exact(
        create_clustered_df(spark, matrix, [0, 0, 0, 1, 1, 1])
    )
    assert result.first().overall_silhouette == pytest.approx(0.667555, abs=1e-6)


def test_silhouette_sample_grows_until_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "FIRST_SAMPLE", 100)
    rng = np.random.default_rng(3)
    clusters = rng.integers(3, size=6000)
    matrix = rng.normal(size=(6000, 3)) + clusters[:, None]
    _, _, mean = silhouette.estimate(
        create_clustered_df(spark, matrix, clusters), tolerance=0.02
    )
    assert mean == pytest.approx(plain.silhouettes(matrix, clusters).mean(), abs=0.02)


@pytest.mark.parametrize(
    "values", [[0.0, 0.1], [0.0, 1.0]], ids=["one cluster", "singletons"]
)
def test_silhouette_is_null_when_undefined(spark, tmp_path, values):
    input_tables = Tables.write(
        tmp_path,
        stored_vectors=[(n, [value] * 100) for n, value in enumerate(values)],
        saved_centers=[(0, [0.0] * 100), (1, [1.0] * 100)],
    )
    assert {
        row[2:] for row in collect_rows(vectors.silhouette(spark, input_tables.path))
    } == {(None, None)}
    assert (
        vectors.approx_silhouette(spark, input_tables.path).first().approx_silhouette
        is None
    )


def test_silhouette_prunes_distant_clusters(spark, monkeypatch):
    n_pairs = spark.sparkContext.accumulator(0)
    original_distance_sums = silhouette.distance_sums

    def count_pairs(left, right, both_ways):
        n_pairs.add(len(left.matrix) * len(right.matrix))
        return original_distance_sums(left, right, both_ways)

    monkeypatch.setattr(silhouette, "distance_sums", count_pairs)
    rng = np.random.default_rng(4)
    clusters = np.append(np.arange(2999) % 12, 12)
    matrix = rng.normal(size=(3000, 6)) + rng.normal(0, 2, (13, 6))[clusters]
    matrix[::500] *= 100
    matrix[clusters == 1] = matrix[1]
    scores = plain.silhouettes(matrix, clusters)
    means = [(c, sum(clusters == c), scores[clusters == c].mean()) for c in range(13)]
    result = silhouette.compute_exact(create_clustered_df(spark, matrix, clusters))
    assert_rows(result, [(*row, scores.mean()) for row in means])
    assert n_pairs.value < 0.2 * len(matrix) ** 2


def test_symmetric_block_distance_sums_match_brute_force():
    matrix = np.random.default_rng(5).normal(size=(1300, 3))
    clusters = np.arange(1300) // 500
    members = silhouette.Members(matrix, clusters, np.ones(1300))
    expected = [
        np.bincount(clusters, plain.distances(matrix, point)) for point in matrix
    ]
    assert silhouette.distance_sums(members, members)[0] == pytest.approx(
        np.array(expected)
    )
