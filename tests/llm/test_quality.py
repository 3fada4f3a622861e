"""Tests for the attention model's gradients and the quality classifier's held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.llm.corpora import create_df, prose
from tests.support import collect_records, collect_rows
from topicmill.llm import attention, jobs, quality, steps

LABELS_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = attention.Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1, 0, 1])
    model = attention.GatedAttention.initial(np.zeros(5), 0.5, rng)
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        weights = model.weights | {name: model.weights[name] + delta}
        scores = attention.GatedAttention(model.centre, weights).forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-4)


def test_attention_locates_spam_passage_regardless_of_position(spark):
    rng = random.Random(0)

    def make_text(n_passages: int, spam_pos: int | None) -> str:
        # Synthetic spam, generated for this test.
        spam = " ".join(f"BUY{rng.randrange(99)}!!!" for _ in range(64))
        return " ".join(
            spam if pos == spam_pos else prose(rng, 64) for pos in range(n_passages)
        )

    docs = [(n, make_text(8, None if n % 2 else rng.randrange(8))) for n in range(200)]
    labels_df = create_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = quality.fit_quality_model(create_df(spark, docs), labels_df, n_steps=400)
    test_df = create_df(
        spark, [(0, make_text(40, None)), (1, make_text(40, 0)), (2, make_text(40, 39))]
    )
    clean, spam_first, spam_last = collect_records(
        quality.score_quality(test_df, model), "doc_id"
    )
    assert (
        clean["score"] > 0.9 and spam_first["score"] < 0.3 and spam_last["score"] < 0.3
    )
    assert (np.argmax(spam_first["attention"]), np.argmax(spam_last["attention"])) == (
        0,
        39,
    )


def test_classifies_held_out_documents_accurately(spark):
    labels = dict(corpora.read_table_rows("labels", "doc_id", "quality"))
    result = collect_rows(jobs.quality_scores(spark, corpora.data_folder()))
    assert len(result) == len(corpora.read_table_rows("documents", "doc_id"))
    for doc_id, held_out, score, predicted in result:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in result if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = corpora.data_folder("sf0.001")
    flipped_labels = [
        {
            "doc_id": doc_id,
            "quality": label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0),
        }
        for doc_id, label in corpora.read_table_rows(
            "labels", "doc_id", "quality", scale="sf0.001"
        )
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    reversed_docs = pq.read_table(f"{data_dir}/documents.parquet")[::-1]
    pq.write_table(reversed_docs, tmp_path / "documents.parquet")
    expected, actual = (
        steps.train_quality_model(spark, path).weights
        for path in (data_dir, str(tmp_path))
    )
    assert all(np.array_equal(expected[name], actual[name]) for name in expected)


def test_training_sample_respects_size_limits_and_skips_invalid_labels(spark):
    docs_df = create_df(spark, [(n, "word " * 100) for n in (*range(50), 0, None)])
    labels_df = create_df(
        spark,
        [*((n, n % 2) for n in (*range(40), 0, 99)), (41, None), (42, 7)],
        LABELS_SCHEMA,
    )
    for max_documents, max_passages, n_expected in (
        (100, 1000, 40),
        (10, 1000, 10),
        (100, 31, 15),
    ):
        bags, targets = quality._sample_training_data(
            docs_df, labels_df, max_documents, max_passages, 0
        )
        assert (len(targets), len(bags.features)) == (n_expected, 2 * n_expected)


@pytest.mark.parametrize("labels, prior", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_edge_case_texts_fall_back_to_prior_without_training_signal(
    spark, labels, prior
):
    texts = [*corpora.EDGE_CASE_TEXTS, "x" * 3_000_000, "long " * 500_000]
    docs_df = corpora.with_clashing_columns(create_df(spark, list(enumerate(texts))))
    model = quality.fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    scored = quality.score_quality(
        docs_df.selectExpr("*", "'old' AS score"), model
    ).toArrow()
    assert scored["score"].to_pylist() == pytest.approx([prior] * len(texts))
    assert corpora.preserves_clashing_columns(scored)
    assert quality.score_quality(docs_df.limit(0), model).isEmpty()
