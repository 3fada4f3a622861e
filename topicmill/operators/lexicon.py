"""Read dictionaries and merge them into one lexicon of ``(term, freq, word_tag, dict_name)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    max_by,
    nullif,
    regexp_extract,
    struct,
)

from topicmill.functions import text
from topicmill.sources import folders, lines, tables

# A dictionary file has one entry per line: a term, an optional frequency and an optional tag.
ENTRY_LINE = r"^(.*?)(?: (-?\d{1,18})(?: ([a-z]+))?| ([a-z]+))?\z"


def read_dictionary(
    spark: SparkSession, path: str, name: str, first_id: int
) -> DataFrame:
    """Parse a dictionary file, assigning ``entry_id`` in line order starting from ``first_id``."""

    def extract_group(group: int):
        entry = text.strip(ltrim("line", lit(lines.BYTE_ORDER_MARK)))
        return nullif(regexp_extract(entry, ENTRY_LINE, group), lit(""))

    return lines.read_numbered_lines(spark, path).select(
        (col("doc_no") + first_id).alias("entry_id"),
        lit(name).alias("dict_name"),
        extract_group(1).alias("term"),
        extract_group(2).cast("long").alias("freq"),
        coalesce(extract_group(3), extract_group(4)).alias("word_tag"),
    )


def merge(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by stripped term, keeping the entire entry with the highest ``entry_id``.

    A null frequency defaults to 1. A frequency of zero or less is a tombstone that deletes the term.
    """
    return (
        entries.withColumn("term", text.strip("term"))
        .filter(col("term") != "")
        .groupBy("term")
        .agg(F.max(struct("entry_id", "freq", "word_tag", "dict_name")).alias("winner"))
        .select(
            "term",
            coalesce("winner.freq", lit(1)).alias("freq"),
            "winner.word_tag",
            "winner.dict_name",
        )
        .filter("freq > 0")
    )


def upsert(entries: DataFrame, path: str) -> None:
    """Upsert entries into the lexicon at ``path``. Use ``stored`` to read it back.

    Only entries newer than the stored entry for their term are appended, so loads are idempotent.
    Tombstones are stored too; otherwise, replaying an older load would restore a deleted term.
    """
    spark = entries.sparkSession
    entries = entries.withColumn("term", text.strip("term")).filter(col("term") != "")
    latest_entries = entries.groupBy("term").agg(
        max_by(struct("*"), "entry_id").alias("entry")
    )
    latest_entries = latest_entries.select("entry.*")
    if folders.exists(spark, path):
        stored_ids = (
            _read_stored_entries(spark, path)
            .groupBy("term")
            .agg(F.max("entry_id").alias("known"))
        )
        latest_entries = latest_entries.join(stored_ids, "term", "left").filter(
            "known is null or entry_id > known"
        )
    latest_entries.select(*entries.columns).write.mode("append").parquet(path)


def _read_stored_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.SCHEMAS["dict_entries"]).parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries stored at ``path`` and merge them into the current lexicon."""
    return merge(_read_stored_entries(spark, path))
