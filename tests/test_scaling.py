"""Tests for data movement and memory usage in training, search and tagging. All data is synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import plain
from tests.support import assert_rows
from topicmill.kernels import pivots
from topicmill.kernels.rows import DenseRows
from topicmill.operators import kmeans, tagging, topic_tree
from topicmill.plans import blocks, models, shards


@pytest.fixture
def relayed(monkeypatch):
    """Record the cell count of each non-empty model broadcast from the driver."""
    model_sizes = []
    original_init = models.BroadcastModel.__init__

    def spy_init(self, spark, rows, *args):
        model_sizes.extend([len(rows)] if len(rows) else [])
        original_init(self, spark, rows, *args)

    monkeypatch.setattr(models.BroadcastModel, "__init__", spy_init)
    return model_sizes


def treat_as_large(monkeypatch):
    monkeypatch.setattr(models, "DIRECT_CELLS", 0)
    monkeypatch.setattr("topicmill.plans.shards.RELAYED_CELLS", 0)


def topic_terms(n_docs):
    rng = np.random.default_rng(0)
    return [
        sorted((rng.choice(12, 5, False) + doc_id % 4 * 10).tolist())
        for doc_id in range(n_docs)
    ]


def make_single_topic_vectors(n_vectors):
    """Generate a single Gaussian cluster in which every vector has a neighbor about 0.5 away."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(0, 0.22, (n_vectors // 2, 100))
    return np.vstack(
        [base_vectors, base_vectors + rng.normal(0, 0.05, base_vectors.shape)]
    )


def pairs_within(matrix, radius):
    return [
        (a, b)
        for a, neighbors in enumerate(plain.neighbors(matrix, radius))
        for b in neighbors
        if a < b
    ]


def test_split_is_skipped_when_replicated_rows_exceed_saved_comparisons():
    sample = DenseRows(make_single_topic_vectors(1000))
    assert pivots.choose_pivots(sample, np.ones(1000, bool), 10**6, 0.35, 500) is None


def topic_vectors(spark, n_docs):
    rng = np.random.default_rng(3)
    docs = topic_terms(n_docs)
    rows = [
        (doc_id, doc_id % 2, terms, rng.random(5).tolist())
        for doc_id, terms in enumerate(docs)
    ]
    schema = "doc_id long, site int, features array<long>, values array<double>"
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.fixture
def relayed_in_passes(relayed, monkeypatch):
    """Record whether each k-means iteration broadcast a model from the driver."""
    broadcast_flags = []
    original_reassign = kmeans._KMeansTrainer.reassign

    def spy_reassign(*args):
        relayed.clear()
        totals = original_reassign(*args)
        broadcast_flags.append(bool(relayed))
        return totals

    monkeypatch.setattr(kmeans._KMeansTrainer, "reassign", spy_reassign)
    return broadcast_flags


def test_large_group_centers_stay_on_executors(spark, relayed_in_passes, monkeypatch):
    def run_clustering():
        return kmeans.cluster_groups(
            topic_vectors(spark, 80), "site", 3, 2, kmeans.StoppingCriteria(3)
        )

    expected = [tuple(row) for row in run_clustering().collect()]
    treat_as_large(monkeypatch)
    monkeypatch.setattr(kmeans, "SMALL_GROUP_DOCS", 5)
    assert_rows(run_clustering(), expected)
    assert set(relayed_in_passes) == {False}


def test_model_is_never_broadcast_after_exceeding_limit(
    spark, relayed_in_passes, monkeypatch
):
    treat_as_large(monkeypatch)
    monkeypatch.setattr(
        "topicmill.plans.shards.broadcast_limit",
        lambda _: 10**9 if relayed_in_passes else 0,
    )
    kmeans.fit(topic_vectors(spark, 80), 10, 4, kmeans.StoppingCriteria(2))
    assert relayed_in_passes == [False, False]


def shuffled_columns(df, capsys):
    df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    return [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs]


@pytest.fixture
def lexicon(spark):
    entries = [("the", 9, "u"), ("cat", 5, "n"), ("hat", 5, "n"), ("runs", 5, "v")]
    return spark.createDataFrame(entries, "term string, freq long, word_tag string")


def test_supervised_tagger_shuffles_only_whole_documents(
    spark, lexicon, capsys, monkeypatch
):
    monkeypatch.setattr("topicmill.plans.products.BAND_LABELS", 3)
    rows = [
        (doc_id, ["the", noun, "runs", "."], list("unvw"))
        for doc_id, noun in enumerate(["cat", "hat"])
    ]
    labeled_df = spark.createDataFrame(
        rows, "doc_id long, tokens array<string>, tags array<string>"
    )
    tagged_df = tagging.tag_in_context(labeled_df.drop("tags"), lexicon, {}, labeled_df)
    assert shuffled_columns(tagged_df, capsys) == [["doc_id", "tokens"]]
    expected = [
        (doc_id, pos, tag) for doc_id in range(2) for pos, tag in enumerate("unv")
    ]
    assert_rows(tagged_df.select("doc_id", "token_pos", "word_tag"), expected)


def test_aligned_blocks_get_one_partition_each(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 20)
    docs_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS doc_id", "array(0L, 1L) AS features"
    )
    cached_blocks = blocks.HeldBlocks(blocks.pack_blocks(docs_df))
    partition_ids = (
        cached_blocks.rows(aligned=True).selectExpr("spark_partition_id()").collect()
    )
    assert len(set(partition_ids)) == cached_blocks.n_blocks == 6


def test_model_over_broadcast_limit_is_sent_as_arrays(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the model was sent as a nested row per feature")

    def reassign_with_low_limit(*args):
        monkeypatch.setattr(models, "broadcast_limit", lambda _: 5000)
        monkeypatch.setattr("topicmill.plans.shards.broadcast_limit", lambda _: 5000)
        return original_reassign(*args)

    vectors_df = topic_vectors(spark, 80)
    original_reassign = kmeans._KMeansTrainer.reassign
    expected = kmeans.fit(vectors_df, 10, 4, kmeans.StoppingCriteria(2)).cost
    monkeypatch.setattr(kmeans._KMeansTrainer, "reassign", reassign_with_low_limit)
    monkeypatch.setattr(models.JoinedModel, "map_blocks", fail_if_called)
    assert kmeans.fit(
        vectors_df, 10, 4, kmeans.StoppingCriteria(2)
    ).cost == pytest.approx(expected)


def test_large_topics_are_split_on_executors(spark, relayed_in_passes, monkeypatch):
    expected = topic_tree.build_tree(topic_vectors(spark, 16), 2).costs
    treat_as_large(monkeypatch)
    monkeypatch.setattr(kmeans, "SMALL_GROUP_DOCS", 5)
    assert topic_tree.build_tree(topic_vectors(spark, 16), 2).costs == pytest.approx(
        expected
    )
    assert set(relayed_in_passes) == {False}


def test_tagger_does_not_checkpoint_per_token_rows(spark, lexicon, monkeypatch):
    rows = [(1, ["the", "cat", "runs"]), (2, [" "]), (3, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    checkpointed_columns = set()
    original_checkpoint = type(docs_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", spy_checkpoint)
    tagged_df = tagging.tag_in_context(docs_df, lexicon, {}).select("token", "word_tag")
    assert_rows(tagged_df, [("the", "u"), ("cat", "n"), ("runs", "v")])
    assert "token_pos" not in checkpointed_columns


def test_cue_based_tagging_shuffles_only_whole_documents(spark, lexicon, capsys):
    rows = [(1, ["cat", "by", ":", "Zub", "7"])]
    docs_df = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    tagged_df = tagging.tag_in_context(docs_df, lexicon, {"by": "nr"})
    assert shuffled_columns(tagged_df, capsys) == [["doc_id", "tokens"]]
    expected_sources = [
        ("cat", "lexicon"),
        ("by", "context"),
        ("Zub", "cue"),
        ("7", "numeral"),
    ]
    assert_rows(tagged_df.select("token", "tag_source"), expected_sources)


def test_model_over_cell_limit_is_not_broadcast(spark, relayed_in_passes, monkeypatch):
    treat_as_large(monkeypatch)
    monkeypatch.setattr(shards, "BROADCAST_CELLS", 100)
    kmeans.fit(topic_vectors(spark, 80), 10, 4, kmeans.StoppingCriteria(1))
    assert relayed_in_passes == [False]


def measure_peak_memory(func):
    tracemalloc.start()
    result = func()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak_bytes


def assign_to_one_term_centers(terms, k):
    block = blocks.Block.of(
        pa.table({"doc_id": terms, "features": terms[:, None].tolist()})
    )
    ones = np.ones((1, k))
    centers = kmeans._Centers(
        kmeans._RunLayout([(k, 1)], 1), np.ones((1, 1), bool), ones, ones
    )
    cells = {"column": np.arange(k), "slot": np.arange(k), "value": ones[0]}
    (_, labels, _), peak_bytes = measure_peak_memory(
        lambda: next(centers.nearest(block, cells))
    )
    return labels, peak_bytes


def test_distance_computation_uses_bounded_memory():
    terms = np.arange(50_000) % 180
    labels, peak_bytes = assign_to_one_term_centers(terms, 180)
    assert np.array_equal(labels, terms) and peak_bytes < 30e6


def test_merging_partial_sums_uses_bounded_memory():
    cells = {
        "feature": np.arange(50_000),
        "slot": np.zeros(50_000, int),
        "value": np.ones(50_000),
    }
    batch = pa.record_batch(shards.split_into_shards(cells, 1)).take([0] * 60)
    sums, peak_bytes = measure_peak_memory(lambda: shards.add_cells([batch]))
    assert sums["value"].tolist() == [60] * 50_000 and peak_bytes < 40e6


def test_topic_tree_does_not_checkpoint_vectors_per_split_round(spark, monkeypatch):
    vectors_df = topic_vectors(spark, 24)
    checkpointed_columns = []
    original_checkpoint = type(vectors_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(vectors_df), "checkpoint", spy_checkpoint)
    assert len(topic_tree.build_tree(vectors_df, 3).splits) == 2
    assert checkpointed_columns.count("features") == 2


def test_sparse_candidate_centers_are_not_densified():
    labels, peak_bytes = assign_to_one_term_centers(np.arange(50_000), 180)
    assert labels.tolist() == [*range(180), *[0] * 49_820] and peak_bytes < 30e6


def test_blocks_are_sent_to_python_in_small_arrow_batches(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 20)
    docs_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS doc_id", "array(0d, 1d) AS vec"
    )
    with blocks.HeldBlocks(blocks.pack_blocks(docs_df)) as cached_blocks:
        assert_rows(
            cached_blocks.rows().mapInArrow(get_batch_sizes, "n long"), [(1,)] * 6
        )
