"""Readers that clean the input tables and key them by ``doc_id``, as the operators expect."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, lower

from topicmill.functions import arrays, text
from topicmill.operators import lexicon, stopwords, tfidf
from topicmill.plans.workspace import materialize
from topicmill.sources import lines, tree
from topicmill.sources.tables import read_table

VECTOR_DIMS = 100
# Size of the entry ID range reserved for each dictionary file. Files load after the table.
ENTRY_IDS_PER_FILE = 1 << 40


def read_dictionary_files(
    spark: SparkSession, paths: Sequence[str], first_id: int = 0
) -> DataFrame:
    """Read and union one or more dictionary files, assigning entry IDs in load order."""
    entry_dfs = (
        lexicon.read_dictionary(
            spark, path, path, first_id + file_index * ENTRY_IDS_PER_FILE
        )
        for file_index, path in enumerate(paths)
    )
    return reduce(DataFrame.unionByName, entry_dfs)


def merged_lexicon(
    spark: SparkSession,
    data_dir: str,
    dictionaries: Sequence[str] | None = None,
    dictionary_files: Sequence[str] = (),
) -> DataFrame:
    """Merge all or selected ``dict_entries`` dictionaries; ``dictionary_files`` take precedence."""
    entries = read_table(spark, data_dir, "dict_entries")
    if dictionaries is not None:
        entries = entries.filter(col("dict_name").isin(*dictionaries))
    if dictionary_files:
        next_id = (entries.agg(F.max("entry_id")).first()[0] or 0) + 1
        entries = entries.unionByName(
            read_dictionary_files(spark, dictionary_files, next_id)
        )
    return lexicon.merge(entries)


def stop_list(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read a stop list as a ``term`` column, from ``stop_lines`` or the file at ``path``."""
    if path:
        raw_lines = lines.read_lines(spark, path).toDF("raw_line")
    else:
        raw_lines = read_table(spark, data_dir, "stop_lines").filter(
            col("list_name") == name
        )
    return stopwords.clean(raw_lines).select("term")


def stop_terms(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a stop list's distinct terms, lowercased to match the TF-IDF vocabulary."""
    return (
        stop_list(spark, data_dir, name).select(lower("term").alias("term")).distinct()
    )


def news_files(
    spark: SparkSession, data_dir: str, tree_root: str | None = None
) -> DataFrame:
    """Read the ``news_files`` table, or the directory or file ``tree_root`` with the same schema."""
    if tree_root:
        # Materialize to read only once: small files are slow to open and may change.
        return materialize(tree.read_tree(spark, tree_root))
    return read_table(spark, data_dir, "news_files")


def notes(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read deduplicated travel notes as ``doc_id``, ``body`` and any extra columns."""
    columns = ["note_id", "body", *extra_columns]
    df = read_table(spark, data_dir, "travel_notes", spread=True, distinct=columns)
    return df.withColumnRenamed("note_id", "doc_id")


def wire_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the short news items as ``(doc_id, body)``."""
    return read_table(spark, data_dir, "wire_texts", spread=True).toDF("doc_id", "body")


def gold_segmented_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, body, tokens, tags)`` for news whose gold tokens concatenate to the body."""
    annotations = read_table(spark, data_dir, "wire_hand_tags").selectExpr(
        "text_id AS doc_id", "words.word AS tokens", "words.word_tag AS tags"
    )
    valid_annotations = annotations.filter(
        "array_size(tokens) > 0 and forall(tokens, token -> token != '')"
    )
    texts = read_table(spark, data_dir, "wire_texts").toDF("doc_id", "body")
    return texts.join(valid_annotations, "doc_id").filter(
        array_join("tokens", "") == text.strip("body")
    )


def token_lines(
    spark: SparkSession, data_dir: str, token_file: str | None = None
) -> DataFrame:
    """Read ``(doc_id, line)`` from ``review_tokens``, or a text file with lines numbered from 0."""
    if token_file:
        return lines.read_numbered_lines(spark, token_file).toDF("doc_id", "line")
    return read_table(spark, data_dir, "review_tokens", spread=True).toDF(
        "doc_id", "line"
    )


def review_counts(
    spark: SparkSession, data_dir: str, token_file: str | None = None
) -> DataFrame:
    """Return the term counts of each tokenized line as ``(doc_id, counts)``."""
    return token_lines(spark, data_dir, token_file).select(
        "doc_id", tfidf.count_terms("line")
    )


def review_terms(
    spark: SparkSession, data_dir: str, token_file: str | None = None
) -> DataFrame:
    """Return ``(doc_id, tokens)`` with each tokenized line's terms in order."""
    df = token_lines(spark, data_dir, token_file)
    return df.select("doc_id", text.terms("line").alias("tokens"))


def review_words(
    spark: SparkSession, data_dir: str, token_file: str | None = None
) -> DataFrame:
    """Return ``(doc_id, words)`` with each tokenized line's words in order, preserving case."""
    df = token_lines(spark, data_dir, token_file)
    return df.select("doc_id", text.words("line").alias("words"))


def review_texts(
    spark: SparkSession, data_dir: str, text_file: str | None = None
) -> DataFrame:
    """Read ``(doc_id, body)`` from ``review_texts`` or a text file, with single-line bodies."""
    if text_file:
        df = lines.read_numbered_lines(spark, text_file)
    else:
        df = read_table(spark, data_dir, "review_texts")
    return df.toDF("doc_id", "body").withColumn("body", text.to_single_line("body"))


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, label)`` for reviews with a non-null topic label."""
    labels = read_table(spark, data_dir, "review_labels").filter(
        "topic_label is not null"
    )
    return labels.toDF("doc_id", "label")


def stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stored vectors as ``(doc_id, vec)``."""
    df = read_table(spark, data_dir, "stored_vectors", spread=True)
    return df.filter(arrays.is_valid_vector("vec", VECTOR_DIMS))


def saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid saved centroids as ``(center_id, vec)``."""
    return read_table(spark, data_dir, "saved_centers").filter(
        arrays.is_valid_vector("vec", VECTOR_DIMS)
    )


def to_points(df: DataFrame) -> DataFrame:
    """Keep rows whose ``vec`` has exactly two finite values, and split it into ``x`` and ``y``."""
    valid_df = df.filter(arrays.is_valid_vector("vec", 2))
    return valid_df.withColumns({"x": get("vec", 0), "y": get("vec", 1)}).drop("vec")


def plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid 2D points as ``(point_id, x, y)``."""
    return to_points(read_table(spark, data_dir, "plane_points", spread=True)).drop(
        "true_class"
    )


def to_labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Convert ``run_predictions`` to ``(run_name, label, cluster)``, dropping null predictions."""
    return predictions.filter("prediction is not null").select(
        "run_name",
        text.extract_class_label("file_name").alias("label"),
        col("prediction").alias("cluster"),
    )
