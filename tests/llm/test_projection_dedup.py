"""Test sorted-projection deduplication against the full cosine similarity matrix."""

import math

import numpy as np

from tests.llm import brute_force
from tests.llm.corpora import create_df, with_clashing_columns
from tests.support import collect_rows
from topicmill.llm import projection_dedup

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = brute_force.components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def collect_near_duplicates(spark, vectors: np.ndarray, **options) -> list[tuple]:
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return sorted(
        collect_rows(
            projection_dedup.find_near_duplicate_vectors(vectors_df, **options)
        )
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(900, 32)))
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.9001 if n % 2 else 0.8999)
        for n in range(200)
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.93))
    vectors += [vectors[1]] * 300 + [7 * vectors[3]]
    vectors = rng.permutation(vectors)
    assert collect_near_duplicates(spark, vectors) == brute_force_duplicates(vectors)


def test_finds_all_pairs_in_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(projection_dedup, "TILE_SIDE", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(2, 32))
    vectors = np.array(
        [
            make_vector_at_cosine(rng, centres[n % 2], rng.uniform(0.94, 1))
            for n in range(800)
        ]
    )
    assert collect_near_duplicates(
        spark, vectors, window=16, n_passes=4
    ) == brute_force_duplicates(vectors)


def test_finds_near_duplicates_within_dominant_diffuse_cluster(spark, monkeypatch):
    monkeypatch.setattr(projection_dedup, "TILE_SIDE", 200)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    vectors = [make_vector_at_cosine(rng, centre, 0.9) for _ in range(700)]
    vectors += [make_vector_at_cosine(rng, vector, 0.9001) for vector in vectors[:100]]
    vectors = rng.permutation([*vectors, *rng.normal(size=(200, 64))])
    assert collect_near_duplicates(spark, vectors, window=8) == brute_force_duplicates(
        vectors
    )


def test_finds_all_pairs_in_large_diffuse_cluster(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    vectors = [make_vector_at_cosine(rng, centre, 0.92) for _ in range(4000)]
    vectors = rng.permutation([*vectors, *vectors[:50], *rng.normal(size=(90, 64))])
    assert collect_near_duplicates(spark, vectors) == brute_force_duplicates(vectors)


def test_pass_count_grows_with_row_count():
    pass_counts = [
        projection_dedup.passes_needed(n, 0.9, 128, 1e-4)
        for n in (0, 128, 10**5, 10**9)
    ]
    assert (
        pass_counts[0] == pass_counts[1] == 1 and 20 < pass_counts[2] < pass_counts[3]
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (4, [1.0, 1.0, 0.0])]
    rows += [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (1, [1e-300, 1e-300]),
    ]
    vectors_df = with_clashing_columns(create_df(spark, rows, VECTORS_SCHEMA))
    expected = [(n, 0, n, True) for n in (*range(10, 22), None, 4)]
    expected += [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (3, 2, 1, False)]
    result = collect_rows(projection_dedup.find_near_duplicate_vectors(vectors_df))
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert projection_dedup.find_near_duplicate_vectors(
        create_df(spark, [], VECTORS_SCHEMA)
    ).isEmpty()
