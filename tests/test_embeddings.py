"""Evaluate learned embeddings against labels that are not used in training."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests import plain
from tests.support import collect_records, stored
from tests.test_text_clustering import column, never
from topicmill.jobs import features, inputs


def in_vocabulary_words(tables, train_ids=None) -> dict[int, list[str]]:
    docs = {n: plain.words(line) for n, line in sorted(tables.rows("review_tokens"))}
    counts = Counter(word for n in train_ids or docs for word in docs[n])
    return {n: [word for word in doc if counts[word] >= 3] for n, doc in docs.items()}


def assert_vectors(
    rows: list[dict], docs: dict, labels: dict, min_accuracy: float
) -> np.ndarray:
    assert [(row["line_no"], row["n_words"]) for row in rows] == [
        (n, len(docs[n])) for n in docs
    ]
    matrix = np.array(column(rows, "vec"))
    assert matrix.shape[1] == 100 and np.isfinite(matrix).all()
    assert matrix.any(axis=1).tolist() == [bool(doc) for doc in docs.values()]

    labeled_vectors = matrix[[n in labels and bool(docs[n]) for n in docs]]
    topics = np.array([labels[n] for n in docs if n in labels and docs[n]])
    similarity = (
        labeled_vectors @ labeled_vectors.T / np.linalg.norm(labeled_vectors, axis=1)
    )
    np.fill_diagonal(similarity, -np.inf)
    assert (topics[similarity.argmax(axis=1)] == topics).mean() >= min_accuracy
    return matrix


def test_paragraph_vectors_cluster_by_topic(spark, tables, tmp_path):
    rows = collect_records(
        features.paragraph_vectors(spark, tables.path, str(tmp_path)), "line_no"
    )
    docs = in_vocabulary_words(tables)
    assert_vectors(rows, docs, plain.labels(tables), 0.7)
    saved_words = column(stored(tmp_path / "model/words", "word"), "word")
    assert saved_words == sorted({word for doc in docs.values() for word in doc})


def test_trains_with_vocabulary_too_large_to_broadcast(spark, built, no_broadcast):
    rows = collect_records(features.paragraph_vectors(spark, built.path), "line_no")
    assert_vectors(rows, in_vocabulary_words(built), plain.labels(built), 0.7)


def test_inferred_vectors_cluster_by_topic(spark, tables, tmp_path):
    result = features.paragraph_vector_inference(spark, tables.path, str(tmp_path))
    labels = plain.labels(tables)
    train_ids = column(stored(tmp_path / "model/docs", "doc_id"), "doc_id")
    assert train_ids == [n for n in in_vocabulary_words(tables) if n not in labels]
    held_out_docs = {
        n: doc
        for n, doc in in_vocabulary_words(tables, train_ids).items()
        if n in labels
    }
    assert_vectors(collect_records(result, "line_no"), held_out_docs, labels, 0.6)


def test_word_vector_means_match_mean_of_saved_vectors(spark, tables, tmp_path):
    rows = collect_records(
        features.word_vector_means(spark, tables.path, str(tmp_path)), "line_no"
    )
    docs = in_vocabulary_words(tables)
    matrix = assert_vectors(rows, docs, plain.labels(tables), 0.7)
    word_vectors = {
        row["word"]: np.array(row["vec"])
        for row in stored(tmp_path / "model/words", "word")
    }
    for vec, doc in zip(matrix, docs.values()):
        assert np.allclose(
            vec, sum(word_vectors[word] for word in doc) / max(len(doc), 1), atol=1e-6
        )
