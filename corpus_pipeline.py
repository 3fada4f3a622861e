"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage writes its output as Parquet for the next stage to read, so a rerun with the same
``out_dir`` resumes after the last completed stage.

Every stage except the last preserves its input columns and keeps ``n_chars`` in sync with the text.
Null or empty text is scored normally and passes through the cleaning stages unchanged. Duplicate
rows are collapsed in the near-duplicate stage. A row with a null ``doc_id`` is never treated as a
duplicate, and a null ``source`` counts as a separate source. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from topicmill.llm import (
    decontamination,
    jaccard_join,
    mixing,
    phrase_dedup,
    quality,
    steps,
)
from topicmill.plans.stages import StageRunner
from topicmill.plans.workspace import resolve_output_dir
from topicmill.sources.tables import table_path


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, row)``, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _drop_emptied_docs(cleaned_df: DataFrame) -> DataFrame:
    """Drop documents that had every word removed, update ``n_chars`` and unpack the columns."""
    has_removals = col("n_removed") > 0
    remaining_df = cleaned_df.filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    if "n_chars" in cleaned_df.schema["row"].dataType.names:
        n_chars = when(has_removals, length("text")).otherwise(col("row.n_chars"))
        remaining_df = remaining_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(remaining_df)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled corpus and drop low-scoring documents."""
    scored_df = quality.score_quality(
        _pack_columns(docs), steps.train_quality_model(spark, sf_dir)
    )
    return _unpack_columns(scored_df.filter(col("score") >= steps.MIN_QUALITY_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document."""
    return _drop_emptied_docs(phrase_dedup.remove_repeated_phrases(_pack_columns(docs)))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching a word 10-gram of a benchmark item, or a shorter item in full."""
    benchmark_df = steps.read(spark, sf_dir, "benchmark")
    return _drop_emptied_docs(
        decontamination.decontaminate(_pack_columns(docs), benchmark_df)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights; ``copy`` numbers each document's copies."""
    plan = steps.build_source_plan(
        docs, mixing.word_count("text"), steps.SOURCE_WEIGHTS
    )
    return mixing.mix(docs, plan)


STAGES = [
    ("quality", filter_by_quality),
    ("near_copies", drop_near_copies),
    ("repeated_phrases", cut_repeated_phrases),
    ("decontamination", cut_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    runner = StageRunner(
        spark, resolve_output_dir(spark, out_dir, "corpus"), input_paths
    )
    docs = steps.documents(spark, sf_dir)
    for name, stage in STAGES:

        def write_stage(path: str, stage=stage, docs=docs) -> None:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)

        docs = spark.read.parquet(runner.run(name, write_stage))
    return docs
