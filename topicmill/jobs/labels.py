"""Jobs that report on and export manually labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from topicmill.jobs import inputs
from topicmill.operators import profiles, reports, tfidf
from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import materialize, resolve_output_dir

COLUMN_ALIASES = {"doc_id": "line_no", "label": "topic_label", "n_docs": "n_lines"}
UNTAGGED = "untagged"


def _select_output_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns and rename them to match the review tables."""
    return df.select(*columns).withColumnsRenamed(COLUMN_ALIASES)


def _load_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = inputs.review_labels(spark, data_dir)
    return inputs.review_texts(spark, data_dir).join(labels, "doc_id")


def _load_weights_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Fit IDF on all lines, and return the labelled lines' TF-IDF weights and those lines."""
    docs, idf = tfidf.fit(inputs.review_counts(spark, data_dir))
    members = docs.join(inputs.review_labels(spark, data_dir), "doc_id")
    return tfidf.weights(members, idf), members


def _write_label_report(
    spark: SparkSession, data_dir: str, out_dir: str, by_label: bool
) -> DataFrame:
    texts = _load_labelled_texts(spark, data_dir)
    report = reports.write_report(texts, "label", f"{out_dir}/report", by_label)
    return _select_output_columns(report, "doc_id", "report_pos", "label", "body")


def label_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ``report`` of labels and their original texts, in corpus order."""
    return _write_label_report(
        spark, data_dir, resolve_output_dir(spark, out_dir, "label_report"), False
    )


def label_report_sorted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ``report`` of labels and texts, sorted by label for review one group at a time."""
    return _write_label_report(
        spark, data_dir, resolve_output_dir(spark, out_dir, "label_report_sorted"), True
    )


def label_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` texts and the total line count for each label."""
    preview = reports.preview(_load_labelled_texts(spark, data_dir), "label", n)
    return _select_output_columns(
        preview, "label", "preview_pos", "doc_id", "body", "n_docs"
    )


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF centroid of each label."""
    centroids = profiles.compute_centroids(*_load_weights_and_members(spark, data_dir))
    return _select_output_columns(centroids, "label", "term", "mean_weight", "n_docs")


def label_keywords(
    spark: SparkSession, data_dir: str, n: int = 10, stop_list: str = "general"
) -> DataFrame:
    """Return the ``n`` highest-weighted terms of each label's centroid, to help name its topic."""
    centroids = profiles.compute_centroids(*_load_weights_and_members(spark, data_dir))
    keywords = profiles.top_keywords(
        centroids, inputs.stop_terms(spark, data_dir, stop_list), n
    )
    return _select_output_columns(
        keywords, "label", "term_rank", "term", "mean_weight", "n_holding"
    )


def label_exemplars(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` original texts nearest each label's centroid as representative examples."""
    weights, members = _load_weights_and_members(spark, data_dir)
    weights = materialize(weights)
    texts = inputs.review_texts(spark, data_dir)
    candidates = weights.join(texts.select("doc_id"), "doc_id", "left_semi")
    exemplars = profiles.find_exemplars(
        candidates, profiles.compute_centroids(weights, members), n
    )
    exemplar_texts = lookup_join(texts, exemplars, ["doc_id"])
    return _select_output_columns(
        exemplar_texts, "label", "exemplar_rank", "doc_id", "cosine", "body"
    )


def topic_corpus_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to ``topics``, partitioned by topic, and return a manifest.

    Unlabelled lines go to the ``untagged`` partition. A rerun overwrites all partitions, so a
    relabelled line never remains in its old partition.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'topic_corpus_export')}/topics"
    texts = inputs.review_texts(spark, data_dir)
    labels = inputs.review_labels(spark, data_dir)
    topic = coalesce(col("label").cast("string"), lit(UNTAGGED))
    with_topic = texts.join(labels, "doc_id", "left").withColumn("topic", topic)
    output_df = _select_output_columns(with_topic, "doc_id", "body", "topic")
    # Rebalance so that a small topic is written as one file and a large one is split across tasks.
    writer = output_df.hint("rebalance", "topic").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="topic")
    return (
        spark.read.schema(output_df.schema)
        .parquet(path)
        .groupBy(col("topic").try_cast("int").alias("topic_label"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(length("body")).alias("n_chars"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
