"""Read and parse corpora stored as UTF-8 text with one document per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import materialize

NAME_SUFFIX = ".txt"
BYTE_ORDER_MARK = "\ufeff"
# Extensions of files that Spark decompresses on read.
COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines into the ``value`` column in no particular order, splitting only on LF."""
    return spark.read.text(path, lineSep="\n")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(doc_no, line)``, numbered from 0 across files in file name order.

    The text is never shuffled: offsets come from a cumulative sum of the line counts per file
    split. Spark's reader strips a leading byte order mark (BOM, U+FEFF). It is restored when the
    file size shows it was present, so a line's content does not depend on file boundaries.
    """
    lines_df = materialize(
        read_lines(spark, path).select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
        )
    )
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    n_preceding_lines = F.sum("n").over(Window.orderBy(decoded_path, "split")) - col(
        "n"
    )
    # The BOM is three bytes long, and the last line may have no trailing LF.
    missing_bytes = col("file_size") - F.sum("n_bytes").over(Window.partitionBy("file"))
    is_bom_stripped = (
        (col("split") == 0)
        & missing_bytes.isin(2, 3)
        & ~col("file").rlike(COMPRESSED_SUFFIX_PATTERN)
    )
    offsets_df = (
        lines_df.groupBy("file", "file_size", "split")
        .agg(
            count("*").alias("n"),
            F.min("row").alias("first_row"),
            F.sum(octet_length("line") + 1).alias("n_bytes"),
        )
        .select(
            "file",
            "split",
            (n_preceding_lines - col("first_row")).alias("shift"),
            when(is_bom_stripped, col("first_row")).alias("marked_row"),
        )
    )
    bom = when(col("row") == col("marked_row"), BYTE_ORDER_MARK)
    return lookup_join(lines_df, offsets_df, ["file", "split"]).select(
        (col("row") + col("shift")).alias("doc_no"),
        concat_ws("", bom, "line").alias("line"),
    )


def parse_named_lines(lines_df: DataFrame) -> DataFrame:
    """Split each ``raw_line`` of the form ``name.txt<TAB>body`` at its first tab.

    Adds ``is_valid``, plus ``file_stem`` and ``body``, which are null for invalid lines.
    """
    file_name = substring_index("raw_line", "\t", 1)
    line = col("raw_line")
    stem_length = length(file_name) - len(NAME_SUFFIX)
    is_valid = line.contains("\t") & file_name.endswith(NAME_SUFFIX) & (stem_length > 0)
    return lines_df.withColumn("is_valid", coalesce(is_valid, lit(False))).withColumns(
        {
            "file_stem": when(col("is_valid"), left(file_name, stem_length)),
            "body": when(col("is_valid"), substr(line, length(file_name) + 2)),
        }
    )
