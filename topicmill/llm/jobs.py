"""Jobs that run each operator on a full input table from a directory of ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from topicmill.llm import (
    decontamination,
    fixity,
    jaccard_join,
    licenses,
    mixing,
    phrase_dedup,
    projection_dedup,
    quality,
    steps,
    suffix_dedup,
    token_counts,
    warc,
)
from topicmill.llm.steps import MIN_QUALITY_SCORE, SOURCE_WEIGHTS, documents, read
from topicmill.plans.workspace import materialize


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and keep the first of each cluster."""
    embeddings = read(spark, data_dir, "embeddings", "vec_id")
    return projection_dedup.find_near_duplicate_vectors(embeddings, threshold)


def long_repeat_removal(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that occur in an earlier document, and report what was removed."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    cleaned = suffix_dedup.remove_long_repeats(docs, min_words)
    return cleaned.select("doc_id", "n_words", "n_removed", "removed", "text")


def repeated_phrase_removal(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count each document's words removed as duplicate phrases, and hash the remaining words."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    normalized = regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return phrase_dedup.remove_repeated_phrases(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return quality.score_quality(
        docs, steps.train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        steps.is_held_out().alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def shingle_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity of 5-word shingles."""
    return jaccard_join.index_shingles(
        documents(spark, data_dir), threshold
    ).components()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def tokens_per_line(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document, in total and per line."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    vocabulary = token_counts.Vocabulary.read(spark, ranks_file)
    return token_counts.attribute_tokens(docs, vocabulary).drop("text")


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Count the words sampled from each document, assigning ``weights`` to the sources in turn."""
    size = mixing.word_count("text").alias("size")
    doc_sizes = materialize(documents(spark, data_dir).select("doc_id", "source", size))
    sampled = mixing.count_copies(
        doc_sizes, steps.build_source_plan(doc_sizes, col("size"), weights)
    )
    n_sampled = (col("size") * col("n_copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", n_sampled, "n_copies", "source"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, max_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark, max_words).select(
        "doc_id",
        "n_words",
        col("n_removed").alias("n_hit"),
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_removed") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write all pages to a new directory of WARC files and return each record's location."""
    return warc.write_archives(read(spark, data_dir, "pages"), out_dir, file_bytes)


def audit_archives(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Compare replica directories of WARC files and locate every damaged record."""
    return fixity.audit_replicas(
        spark, {directory: directory for directory in replicas}
    )
