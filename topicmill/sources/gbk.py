"""Decode, audit and compact news articles stored as small GBK-encoded files."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from topicmill.functions import text
from topicmill.sources import lines, sinks

# GBK cannot encode this character, so each occurrence in decoded text marks one invalid byte.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode(content: Column | str) -> Column:
    """Decode GBK bytes, replacing each byte that does not start a valid character with U+FFFD.

    Spark's ``decode`` supports GBK only with legacy session settings, and it may also consume the
    byte that follows an invalid lead byte.
    """

    @arrow_udf("string")
    def decode_gbk(contents: pa.Array) -> pa.Array:
        decoded = [
            None if raw is None else raw.decode("gbk", "replace")
            for raw in contents.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    return decode_gbk(content)


def with_article_columns(files_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a single-line ``body``, which is null for unreadable files.

    A trailing ``.TXT`` is normalized to ``.txt``. Each source line is followed by one space.
    """
    body = col("body")
    is_terminated = (body == "") | body.endswith("\n") | body.endswith("\r")
    trailing_space = when(is_terminated, "").when(~is_terminated, " ")
    return files_df.withColumns(
        {
            "file_name": regexp_replace(
                text.base_name("file_path"), r"\.TXT\z", ".txt"
            ),
            "body": decode("file_bytes"),
        }
    ).withColumn("body", concat(text.flatten(body), trailing_space))


def compact_files(
    files_df: DataFrame, compacted_path: str, unreadable_path: str
) -> DataFrame:
    """Compact files into large UTF-8 files of ``name<TAB>body`` lines and record unreadable paths.

    Returns the compacted lines, read back from storage, in the ``raw_line`` column.
    """
    is_unreadable = col("file_bytes").isNull()
    sinks.write_table(
        files_df.filter(is_unreadable).select("file_path"), unreadable_path
    )
    articles_df = with_article_columns(
        files_df.filter(~is_unreadable).hint("rebalance")
    )
    sinks.write_lines(
        articles_df, concat_ws("\t", text.flatten("file_name"), "body"), compacted_path
    )
    return lines.read_lines(files_df.sparkSession, compacted_path).toDF("raw_line")


def count_decoding_errors(files_df: DataFrame) -> DataFrame:
    """Return ``n_bad_bytes`` and valid ``n_chars`` per ``file_path``, both null if unreadable."""
    n_valid_chars = length(replace("decoded", lit(REPLACEMENT_CHAR), lit("")))
    return files_df.withColumn("decoded", decode("file_bytes")).select(
        "file_path",
        (length("decoded") - n_valid_chars).alias("n_bad_bytes"),
        n_valid_chars.alias("n_chars"),
    )
