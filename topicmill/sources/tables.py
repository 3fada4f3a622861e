"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans.workspace import get_parallelism
from topicmill.sources import folders

SCHEMAS = {
    "travel_notes": "note_id long, page_id long, site string, fetched_at timestamp, body string",
    "news_files": "file_path string, modified_at timestamp, file_bytes binary",
    "news_lines": "line_id long, raw_line string",
    "review_texts": "line_no long, body string",
    "review_tokens": "line_no long, tokens string",
    "review_labels": "line_no long, topic_label int",
    "run_predictions": "file_name string, run_name string, prediction int",
    "plane_points": "point_id long, vec array<double>, true_class int",
    "stored_vectors": "doc_id long, vec array<float>",
    "saved_centers": "center_id long, vec array<double>",
    "dict_entries": "entry_id long, dict_name string, term string, freq long, word_tag string",
    "stop_lines": "stop_id long, list_name string, raw_line string",
    "wire_texts": "text_id long, body string",
    "wire_hand_tags": "text_id long, words array<struct<word:string,word_tag:string>>",
    "vector_feed": "feed_id long, batch_no int, vec array<float>",
    "documents": "doc_id long, text string, lang string",
}
SPLIT_BYTES = 128 << 20
BATCH_BYTES = 64 << 30
# Spark ignores files that are older than the newest one by more than this (default: one week).
MAX_FILE_AGE = "3650000d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def repartition_if_small(df: DataFrame, path: str, partition_key: str) -> DataFrame:
    """Repartition by key if the table at ``path`` has fewer input splits than there are cores.

    This is worthwhile before expensive per-row work. Larger tables are returned without a shuffle.
    """
    spark = df.sparkSession
    n_files, n_bytes = folders.get_file_count_and_size(spark, path)
    if max(n_files, n_bytes / SPLIT_BYTES) < get_parallelism(spark):
        return df.repartition(get_parallelism(spark), partition_key)
    return df


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spread: bool = False,
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Read a table, optionally selecting and deduplicating the columns in ``distinct``.

    If ``spread`` is set, apply ``repartition_if_small`` with the first column as the key.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if spread:
        df = repartition_if_small(df, path, df.columns[0])
    return df.select(*distinct).distinct() if distinct else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table, limiting each micro-batch to ``files_per_batch`` or else ``BATCH_BYTES``.

    Files are read regardless of age, so backfills and copies that preserve modification times
    are included.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{table_name}.[p]arquet")
