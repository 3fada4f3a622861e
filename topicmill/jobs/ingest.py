"""Jobs that ingest raw files, dictionaries and stop lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    md5,
    split,
    when,
)

from topicmill.functions import text
from topicmill.jobs import inputs
from topicmill.operators import lexicon, stopwords
from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import materialize, resolve_output_dir
from topicmill.sources import gbk, lines, sinks, tree
from topicmill.sources.tables import read_table


def list_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively with their size and MD5, including hidden and empty files."""
    return tree.read_tree(spark, root).select(
        "file_path",
        text.base_name("file_path").alias("file_name"),
        length("file_bytes").cast("long").alias("n_bytes"),
        md5("file_bytes").alias("content_md5"),
    )


def list_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one trimmed document per line, with the line number as the join key for labels."""
    numbered_lines = lines.read_numbered_lines(spark, path)
    return numbered_lines.select("doc_no", text.strip("line").alias("body"))


def news_consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_root: str | None = None,
) -> DataFrame:
    """Compact small GBK files into a few large UTF-8 files with one name/body line per article.

    Reads the ``news_files`` table, or the directory or single file at ``tree_root``. Writes
    ``merged``, ``unreadable`` and a ``summary`` recording success or failure, and returns the
    merged lines read back from the output.
    """
    out_dir = resolve_output_dir(spark, out_dir, "news_consolidate")
    try:
        files = inputs.news_files(spark, data_dir, tree_root)
        merged = gbk.compact_files(files, f"{out_dir}/merged", f"{out_dir}/unreadable")
    except Exception as error:
        sinks.write_summary(spark, out_dir, succeeded=False, error=repr(error))
        raise
    sinks.write_summary(spark, out_dir, succeeded=True)
    parts = split("raw_line", "\t", 2)
    return merged.select(parts[0].alias("file_name"), get(parts, 1).alias("body"))


def encoding_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_root: str | None = None,
) -> DataFrame:
    """Count unreadable, empty and corrupt GBK files per section, before compaction masks them.

    The paths of unreadable and corrupt files are written to ``faulty``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "encoding_audit")
    files = materialize(
        gbk.count_decoding_errors(inputs.news_files(spark, data_dir, tree_root))
    )
    n_bad_bytes = col("n_bad_bytes")
    n_chars = col("n_chars")
    error_type = (
        when(n_chars.isNull(), "unreadable")
        .when(n_bad_bytes > 0, "damaged")
        .alias("fault")
    )
    invalid_files = files.select("file_path", error_type, n_bad_bytes).filter(
        "fault is not null"
    )
    sinks.write_table(invalid_files, f"{out_dir}/faulty")
    return files.groupBy(text.top_folder("file_path").alias("section_folder")).agg(
        count("*").alias("n_files"),
        count_if(n_chars.isNull()).alias("n_unreadable"),
        count_if(n_chars + n_bad_bytes == 0).alias("n_empty"),
        count_if(n_bad_bytes > 0).alias("n_damaged"),
        coalesce(F.sum(n_bad_bytes), lit(0)).alias("n_bad_bytes"),
        coalesce(F.sum(n_chars), lit(0)).alias("n_chars"),
    )


def label_from_name(
    spark: SparkSession, data_dir: str, class_pattern: str | None = None
) -> DataFrame:
    """Extract each file's ground-truth class from its name.

    The class is the name's first character, or the substring matched by ``class_pattern``.
    A class that appears in multiple sections is ambiguous.
    """
    class_name = text.extract_class_label(
        text.base_name("file_path"), class_pattern
    ).alias("class_name")
    files = read_table(spark, data_dir, "news_files").select("file_path", class_name)
    section_counts = files.groupBy("class_name").agg(
        count_distinct(text.top_folder("file_path")).alias("n_sections")
    )
    is_digit = col("class_name").rlike(r"^[0-9]+\z").alias("is_digit")
    return lookup_join(files, section_counts, ["class_name"]).select(
        *files.columns, is_digit, "n_sections"
    )


def read_named_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse merged news lines into name and body; flag and quarantine malformed lines."""
    out_dir = resolve_output_dir(spark, out_dir, "read_named_lines")
    parsed = lines.parse_named_lines(read_table(spark, data_dir, "news_lines"))
    malformed = parsed.filter("not is_valid").select("line_id", "raw_line")
    sinks.write_table(malformed, f"{out_dir}/malformed")
    return parsed.drop("raw_line")


def load_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms of each stop list, with the number of source lines per term."""
    terms = stopwords.clean(read_table(spark, data_dir, "stop_lines"))
    return terms.groupBy("list_name", "term").agg(count("*").alias("n_lines"))


def merge_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the dictionaries into the stored ``lexicon`` and return it.

    Later entries take precedence. Rerun with the same ``out_dir`` to upsert more dictionaries.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'merge_dictionaries')}/lexicon"
    entries = read_table(spark, data_dir, "dict_entries")
    lexicon.upsert(entries.filter("dict_name = 'base'"), path)
    lexicon.upsert(entries.filter("dict_name != 'base'"), path)
    return lexicon.stored(spark, path)
