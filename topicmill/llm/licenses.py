"""License detection by hashing normalized text, using only built-in Spark functions.

Following the SPDX matching guidelines, normalization ignores differences that do not change a
license: case, punctuation, whitespace, comment markers, list numbers, copyright lines and spelling
variants. Digests are then hash-joined to those of known license texts, so every match is exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from topicmill.llm.license_texts import iter_license_texts
from topicmill.plans.joins import lookup_join

# Maps variant spellings, matched as substrings, to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)[ \t]*\d{4})[^\n]*"
)
LIST_NUMBER = r"\d{1,2}[.)][ \t]"


def normalize_lines(text: Column) -> Column:
    """Normalize text to its canonical letters and digits, preserving line breaks."""
    lines = regexp_replace(lower(text), r"\r\n?", "\n")
    body = regexp_replace(
        lines, rf"(?dm)^{NON_ALPHANUMERIC}*(?:{COPYRIGHT_LINE}|{LIST_NUMBER})", ""
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        body = replace(body, lit(variant), lit(canonical))
    return regexp_replace(body, f"{NON_ALPHANUMERIC}+", "")


def digest(lines: Column) -> Column:
    """Return the SHA-256 of normalized text, ignoring line breaks, or null if it is blank."""
    return when(btrim(lines, lit("\n")) != "", sha2(replace(lines, lit("\n")), 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license_id, text)`` for the license texts and notices bundled with the library."""
    license_ids, texts = (
        split(lit("\0".join(values)), "\0") for values in zip(*iter_license_texts())
    )
    pairs = inline(arrays_zip(license_ids, texts))
    return spark.range(1, numPartitions=1).select(pairs).toDF("license_id", "text")


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each ``(doc_id, text)`` against ``licenses``, which defaults to ``known_licenses``.

    The full text, each paragraph and each line are looked up, so notices embedded in other
    documents are found too. Each output row has the ``doc_id``, the ``digest`` of the full text,
    the ``license_id`` matching the full text, and the sorted ``license_ids`` matched at any level.

    A null text, or one with only symbols and copyright lines, has no digest and no license. If
    several licenses share a text, the smallest identifier is used. Rows with the same ``doc_id``
    (including null) and digest are deduplicated. Other columns are ignored, texts are never
    truncated, and empty input gives empty output.
    """
    lines = normalize_lines(coalesce(col("text").cast("string"), lit(""))).alias(
        "lines"
    )
    license_lookup = (
        (known_licenses(docs.sparkSession) if licenses is None else licenses)
        .select("license_id", lines)
        .groupBy(digest(col("lines")).alias("part_digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    paragraphs = array_remove(split("lines", "\n\n"), col("lines"))
    parts = concat(array("lines"), paragraphs, split("lines", "\n"))
    is_full_text = col("place") == 0
    part_digest = when(is_full_text, col("digest")).otherwise(digest(col("part")))
    digests = (
        docs.select("doc_id", lines)
        .withColumn("digest", digest(col("lines")))
        .select("doc_id", "digest", posexplode(parts).alias("place", "part"))
        .withColumn("part_digest", part_digest)
        .drop("part")
    )
    return (
        lookup_join(digests, license_lookup, ["part_digest"], "left")
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            get(collect_set(when(is_full_text, col("license_id"))), 0).alias(
                "license_id"
            ),
            sort_array(collect_set("license_id")).alias("license_ids"),
        )
    )
