"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import apply_random_edits, create_df, prose
from tests.support import collect_rows
from topicmill.llm import jaccard_join, shingle_sets


def borderline_corpus() -> list[tuple]:
    """Generate clusters around the similarity threshold, a long chain and exact-threshold pairs."""
    rng = random.Random(3)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        "Four words only here",
        "four WORDS only here",
        "É x",
        "é x",
    ]
    for length, max_edits, n_docs in ((60, 3, 50), (200, 8, 40), (12_000, 320, 5)):
        base_text = prose(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(max_edits))
            for _ in range(n_docs)
        ]
    chain_words = corpora.words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_words = corpora.words(rng, 104, vocabulary=10**9)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    footer = prose(rng, 40)
    texts += [f"{prose(rng, rng.randrange(12))} {footer}" for _ in range(60)]
    texts += [prose(rng, rng.randrange(30, 90), vocabulary=2) for _ in range(40)]
    return list(zip(rng.sample(range(-1000, 10**12), len(texts)), texts))


@pytest.mark.parametrize("percent, n", [(80, 5), (50, 2)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, percent, n):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 25)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_TASK", 20)
    monkeypatch.setattr(shingle_sets, "CROWD_SIZE", 12)
    docs = borderline_corpus()
    edges = brute_force.jaccard_links(docs, percent, n)
    component_ids = brute_force.components(dict(docs), edges)
    index = jaccard_join.index_shingles(create_df(spark, docs), percent / 100, n)

    expected = [
        (doc_id, len(brute_force.shingles(text, n)), component_ids[doc_id])
        for doc_id, text in docs
    ]
    assert sorted(collect_rows(index.components())) == sorted(expected)
    representatives = {
        representative for _, _, representative in collect_rows(index.members)
    }
    pairs = sorted(collect_rows(index.pairs().select("src", "dst")))
    assert pairs == sorted(edge for edge in edges if representatives.issuperset(edge))


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 3000), st.integers(0, 300), st.integers(0, 300))
def test_bitmap_distance_never_exceeds_symmetric_difference(n_shared, n_left, n_right):
    hashes = np.random.default_rng(n_shared).integers(
        -(2**63), 2**63, n_left + n_shared + n_right
    )
    hash_sets = hashes[: n_left + n_shared], hashes[n_left:]
    a, b = jaccard_join._fold_bitmaps(
        [shingle_sets.build_bitmap(hash_set).tobytes() for hash_set in hash_sets]
    )
    assert np.bitwise_count(a ^ b).sum() <= n_left + n_right


def test_large_cluster_needs_linear_number_of_verified_pairs(spark, monkeypatch):
    verified_counts = []
    original_links = jaccard_join.ShingleIndex._links

    def links_spy(index, cells):
        edges_df = original_links(index, cells)
        verified_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard_join.ShingleIndex, "_links", links_spy)
    rng = random.Random(0)
    base_text = prose(rng, 200)
    docs = [(n, apply_random_edits(rng, base_text, n % 2)) for n in range(2000)]
    result = jaccard_join.index_shingles(create_df(spark, docs)).components()
    assert collect_rows(result.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(verified_counts) < 5000


def test_keeps_one_row_per_duplicate_group(spark):
    docs = [(5, "a b c"), (2, "A B C"), (2, "A B C"), (7, None), (8, None), (9, "")]
    docs += [(None, "a b c")] * 2
    input_df = corpora.with_clashing_columns(create_df(spark, docs))
    result = jaccard_join.drop_near_duplicates(input_df).toArrow()
    assert sorted(result["doc_id"].to_pylist(), key=str) == [2, 7, 8, 9, None, None]
    assert corpora.preserves_clashing_columns(result)


def test_components_preserve_duplicate_rows(spark):
    docs = [(4, "a b"), (4, "a b"), (3, "a b"), (None, "a b")]
    result = collect_rows(
        jaccard_join.index_shingles(create_df(spark, docs)).components()
    )
    assert sorted(result, key=str) == [(3, 1, 3), (4, 1, 3), (4, 1, 3), (None, 1, None)]


def test_empty_input_has_no_components_or_pairs(spark):
    index = jaccard_join.index_shingles(create_df(spark, []))
    assert index.components().isEmpty() and index.pairs().isEmpty()
