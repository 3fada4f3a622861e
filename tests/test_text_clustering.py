"""Test text clustering pipelines against brute-force references and held-out ground-truth labels."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from tests import plain
from tests.support import assert_rows, collect_records, stored, summary, read_text_lines
from topicmill.jobs import density, features, inputs, news
from topicmill.kernels import lloyd
from topicmill.kernels.rows import rows_from_table as kernel_rows
from topicmill.operators import kmeans, tfidf

LONG_LIST_TYPE = pa.list_(pa.int64())


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def clusters_by_line(rows: list[dict]) -> dict:
    return {row["line_no"]: row["cluster_id"] for row in rows}


def assert_report(rows: list[dict], id_col: str, texts: dict, out_dir) -> None:
    report_order = sorted(
        (row["cluster_id"], row[id_col]) for row in rows if row[id_col] in texts
    )
    entries = {
        doc: (plain.to_single_line(texts[doc]), i + 1)
        for i, (_, doc) in enumerate(report_order)
    }
    assert [(row["body"], row["report_pos"]) for row in rows] == [
        entries.get(row[id_col], (None, None)) for row in rows
    ]
    assert read_text_lines(out_dir / "report") == [
        f"{c}\t{entries[doc][0]}" for c, doc in report_order
    ]


def expected_class_rows(
    labels: list, tokens: list[list], clusters: list[int]
) -> list[tuple]:
    rows = []
    for label in set(labels):
        doc_indices = [i for i, doc_label in enumerate(labels) if doc_label == label]
        counts = np.bincount([clusters[i] for i in doc_indices], minlength=10).tolist()
        n_tokens = sum(len(tokens[i]) for i in doc_indices)
        n_correct = max(counts)
        rows.append(
            (
                label,
                len(doc_indices),
                n_tokens,
                counts,
                n_correct,
                100 * n_correct / len(doc_indices),
            )
        )
    return rows


def never(*args, **kwargs):
    raise AssertionError("a finished stage was run again")


def test_news_clusters(spark, tables, tmp_path):
    lines = dict(tables.rows("news_lines"))
    tokens = plain.news_tokens(tables, lines)
    rows = collect_records(
        news.news_hashed_kmeans(spark, tables.path, str(tmp_path)), "line_id"
    )
    classes = [lines[n][0] for n in tokens]
    clusters = column(rows, "cluster_id")
    plain.assert_kmeans_result(plain.hashed_tfidf(tokens.values()), rows, 10)
    assert plain.indices(classes, clusters)["v_measure"] >= 0.25

    class_stats = {
        row[0]: row
        for row in expected_class_rows(classes, list(tokens.values()), clusters)
    }
    overall_accuracy = 100 * sum(row[4] for row in class_stats.values()) / len(rows)
    column_names = [
        "line_id",
        "class_name",
        "n_tokens",
        "class_accuracy_pct",
        "overall_accuracy_pct",
    ]
    assert_rows(
        [tuple(row[name] for name in column_names) for row in rows],
        [
            (n, c, len(tokens[n]), class_stats[c][5], overall_accuracy)
            for n, c in zip(tokens, classes)
        ],
    )
    assert summary(tmp_path)["cost"] == pytest.approx(sum(column(rows, "sq_distance")))
    malformed_ids = column(stored(tmp_path / "malformed", "line_id"), "line_id")
    assert malformed_ids == sorted(set(lines) - set(tokens))


def test_news_clusters_from_text_file_without_broadcasts(
    spark, built, tmp_path, no_broadcast
):
    lines = [line or "" for _, line in built.rows("news_lines")]
    (tmp_path / "news.txt").write_text("\n".join(lines))
    result_df = news.news_hashed_kmeans(
        spark, built.path, lines_path=str(tmp_path / "news.txt"), n_buckets=300, k=4
    )
    tokens = plain.news_tokens(built, dict(enumerate(lines)))
    plain.assert_kmeans_result(
        plain.hashed_tfidf(tokens.values(), 300),
        collect_records(result_df, "line_id"),
        4,
    )


def test_news_pipeline_runs_from_files_and_resumes_without_refitting(
    spark, tables, tmp_path, monkeypatch
):
    news.news_files_to_accuracy(spark, tables.path, str(tmp_path))
    merged = dict(enumerate(read_text_lines(tmp_path / "merged")))
    files = [
        (path, data) for path, _, data in tables.rows("news_files") if data is not None
    ]
    assert sorted(merged.values()) == sorted(
        "\t".join(plain.parse_article(*file)) for file in files
    )
    tokens = plain.news_tokens(tables, merged)
    assignments = stored(tmp_path / "assignments", "doc_id")
    classes = [merged[n][0] for n in tokens]
    clusters = column(assignments, "cluster_id")
    plain.assert_kmeans_result(plain.hashed_tfidf(tokens.values()), assignments, 10)
    assert plain.indices(classes, clusters)["v_measure"] >= 0.25

    monkeypatch.setattr(kmeans, "fit", never)
    class_stats = expected_class_rows(classes, list(tokens.values()), clusters)
    totals = 100 * sum(row[4] for row in class_stats) / len(tokens), sum(
        column(assignments, "sq_distance")
    )
    resumed_df = news.news_files_to_accuracy(spark, tables.path, str(tmp_path))
    assert_rows(resumed_df, [row + totals for row in class_stats])


def test_language_clusters(spark, tables, tmp_path):
    result_df = news.language_cluster_accuracy(spark, tables.path, str(tmp_path))
    docs = sorted(tables.rows("documents"))
    assignments = stored(tmp_path / "assignments", "doc_id")
    terms = [plain.terms(text) for _, text, _ in docs]
    plain.assert_kmeans_result(plain.hashed_tfidf(terms), assignments, 10)
    assert_rows(
        result_df,
        expected_class_rows(
            [doc[2] for doc in docs], terms, column(assignments, "cluster_id")
        ),
    )


@pytest.mark.parametrize("seed", range(5))
def test_empty_documents_do_not_collapse_topic_clusters(seed):
    rng = np.random.default_rng(seed)
    topics = np.arange(400) % 4
    docs = [rng.choice(90, 16, replace=False) + 90 * topic for topic in topics] + [
        []
    ] * 200
    rows = kernel_rows(pa.table({"features": pa.array(docs, LONG_LIST_TYPE)}))
    clusters, _ = lloyd.cluster_rows(
        rows, np.arange(len(docs)), 6, (seed,), lloyd.StoppingCriteria(50)
    )
    assert plain.indices(topics, clusters[:400])["homogeneity"] >= 0.7


def reference_dbscan_sweep(docs, radii, min_points: int = 10):
    matrix = plain.tfidf(docs)
    sq_distances = plain.sq_distances(matrix, matrix)
    for radius in radii:
        neighbors = [np.flatnonzero(row <= radius**2 + 1e-12) for row in sq_distances]
        yield plain.dbscan(neighbors, min_points)


def assert_sweep(spark, tables) -> None:
    rows = collect_records(density.dbscan_text_eps_sweep(spark, tables.path), "eps")
    radii = [float(row.pop("eps")) for row in rows]
    assert radii == [0.005, 0.05, 0.2, 0.5, 0.7]
    for row, expected in zip(
        rows, reference_dbscan_sweep(plain.review_terms(tables).values(), radii)
    ):
        sizes = Counter(expected[0])
        n_core = sum(expected[1])
        n_noise = sizes.pop(-1, 0)
        max_cluster_size = max(sizes.values(), default=0)
        assert list(row.values()) == [
            len(sizes),
            n_core,
            sizes.total() - n_core,
            n_noise,
            max_cluster_size,
        ]


def test_dbscan_eps_sweep(spark, tables):
    assert_sweep(spark, tables)


def topic_counts(docs: dict, topics: dict) -> tuple[Counter, dict]:
    term_counts = defaultdict(Counter)
    for line_no, topic in topics.items():
        term_counts[topic].update(docs[line_no])
    return Counter(topics.values()), dict(sorted(term_counts.items()))


def test_news_clusters_with_l2_normalization_and_class_pattern(spark, built):
    lines = dict(built.rows("news_lines"))
    result_df = news.news_hashed_kmeans(
        spark, built.path, class_pattern="^..?", normalize=True
    )
    rows = collect_records(result_df, "line_id")
    tokens = plain.news_tokens(built, lines)
    matrix = plain.hashed_tfidf(tokens.values())
    plain.assert_kmeans_result(
        matrix / np.linalg.norm(matrix, axis=1).clip(1e-9)[:, None], rows, 10
    )
    stems = [lines[n].split("\t")[0].removesuffix(".txt") for n in tokens]
    assert column(rows, "class_name") == [stem[:2] for stem in stems]


def test_dense_text_export_writes_full_matrix(spark, built, tmp_path):
    docs = plain.review_terms(built).values()
    features.export_weight_matrix(spark, built.path, str(tmp_path), dense_text=True)
    assert read_text_lines(tmp_path / "terms.txt") == list(plain.idf_factors(docs))
    assert np.loadtxt(read_text_lines(tmp_path / "matrix.txt")) == pytest.approx(
        plain.tfidf(docs)
    )
