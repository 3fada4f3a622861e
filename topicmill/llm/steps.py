"""Steps and settings shared by the jobs and the corpus pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from topicmill.llm import mixing, quality
from topicmill.llm.attention import GatedAttention
from topicmill.sources.tables import repartition_if_small, table_path

MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)


def read(
    spark: SparkSession, data_dir: str, name: str, partition_col: str | None = None
) -> DataFrame:
    """Read a full table; if small, repartition it across all cores by ``partition_col`` if set."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_if_small(df, path, partition_col) if partition_col else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return read(spark, data_dir, "documents", "doc_id")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out from training, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Train the classifier on the quality labels, excluding the held-out fold."""
    labels = read(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    return quality.fit_quality_model(
        documents(spark, data_dir), labels.filter(~is_held_out())
    )


def build_source_plan(
    docs: DataFrame, size: Column, weights: Sequence[float]
) -> DataFrame:
    """Build a mixing plan that targets 1.5x the corpus size, capping each source at 2x its size."""
    return mixing.plan_mix(
        mixing.assign_cyclic_weights(mixing.compute_source_sizes(docs, size), weights)
    )
