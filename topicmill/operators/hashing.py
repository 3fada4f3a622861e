"""TF-IDF over hashed buckets, which needs no vocabulary and never shuffles the documents.

A bucket weighs ``count * ln((1 + N) / (1 + df))``, and by default documents are not scaled.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    unwrap_udt,
)

from topicmill.functions import arrays
from topicmill.plans.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_limit,
    lookup_join,
    with_totals,
)

N_BUCKETS = 2000


def bucket_counts(docs: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Replace ``tokens`` by ascending bucket numbers, ``features``, and their counts, ``values``.

    The hash is 32-bit MurmurHash3 with seed 42. SQL's ``hash`` differs from it on most strings.
    """
    hasher = HashingTF(inputCol="tokens", outputCol="_vector", numFeatures=n_buckets)
    return (
        hasher.transform(docs)
        .withColumn("_vector", unwrap_udt("_vector"))
        .withColumns(
            {"features": col("_vector.indices"), "values": col("_vector.values")}
        )
        .drop("tokens", "_vector")
    )


def entries(counts: DataFrame) -> DataFrame:
    """One row per document and ``bucket_id``, with the count ``tf``."""
    others = [name for name in counts.columns if name not in ("features", "values")]
    pairs = arrays_zip("features", col("values").cast("array<long>"))
    return counts.select(*others, inline(pairs).alias("bucket_id", "tf"))


def fit(counts: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """``bucket_id, df, n_docs, idf`` for every bucket, from a single pass over the counts."""
    # Every document also counts towards bucket -1, which thereby gives their number.
    used = counts.selectExpr(
        "explode(array_append(features, -1)) AS bucket_id", "1 AS n"
    )
    every = counts.sparkSession.range(-1, n_buckets).selectExpr("int(id)", "0")
    frequencies = used.union(every).groupBy("bucket_id").agg(F.sum("n").alias("df"))
    return (
        with_totals(frequencies, [], n_docs=F.max("df"))
        .filter("bucket_id >= 0")
        .withColumn("idf", expr("ln((1 + n_docs) / (1 + df))"))
    )


def weights(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """The ``entries`` of any documents, with their ``weight`` under fitted factors."""
    rows = entries(counts)
    return lookup_join(rows, factors.select("bucket_id", "idf"), ["bucket_id"]).select(
        *rows.columns, (col("tf") * col("idf")).alias("weight")
    )


def _apply_idf_by_subquery(counts: DataFrame, factors: DataFrame) -> DataFrame:
    table = factors.agg(sort_array(collect_list(struct("bucket_id", "idf")))["idf"])
    weighed = (
        "zip_with(features, `values`, (bucket, tf) -> tf * idf[bucket]) AS `values`"
    )
    return counts.withColumn("idf", table.scalar()).selectExpr(
        "doc_id", "features", weighed
    )


def _apply_idf_by_join(counts: DataFrame, factors: DataFrame) -> DataFrame:
    weighed = (
        weights(counts, factors)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("bucket_id", "weight"))).alias("entries"))
    )
    return counts.join(weighed, "doc_id", "left").select(
        "doc_id", "features", coalesce("entries.weight", "values").alias("values")
    )


def vectors(
    counts: DataFrame,
    factors: DataFrame,
    n_buckets: int = N_BUCKETS,
    normalize: bool = False,
) -> DataFrame:
    """``(doc_id, features, values)`` with weights in place of counts, of unit length if asked."""
    fits = n_buckets * ROW_OVERHEAD_BYTES <= broadcast_limit(counts.sparkSession)
    weigh = _apply_idf_by_subquery if fits else _apply_idf_by_join
    weighed = weigh(counts.select("doc_id", "features", "values"), factors)
    return (
        weighed.withColumn("values", arrays.unit(col("values")))
        if normalize
        else weighed
    )


def compute_collision_stats(terms: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Per bucket count, how a vocabulary of ``(term, n_occurrences)`` would collide."""
    hashed = terms.select(array("term").alias("tokens"), "n_occurrences")
    for width in widths:
        hasher = HashingTF(
            inputCol="tokens", outputCol=f"in_{width}", numFeatures=width
        )
        hashed = hasher.transform(hashed)
    places = [
        struct(lit(width).alias("n_buckets"), unwrap_udt(f"in_{width}")["indices"][0])
        for width in widths
    ]
    buckets = (
        hashed.select(
            inline(array(*places)).alias("n_buckets", "bucket_id"), "n_occurrences"
        )
        .groupBy("n_buckets", "bucket_id")
        .agg(count("*").alias("n_terms"), F.sum("n_occurrences").alias("n_occurrences"))
        .drop("bucket_id")
    )
    unused = terms.sparkSession.range(1).select(
        explode(arrays.array_literal(widths, "int")), lit(0), lit(0)
    )
    shared = (col("n_terms") > 1).cast("long")
    return (
        buckets.union(unused)
        .groupBy("n_buckets")
        .agg(
            count_if(col("n_terms") > 0).alias("n_used"),
            F.sum(shared * col("n_terms")).alias("n_colliding_terms"),
            F.sum(shared * col("n_occurrences")).alias("n_colliding_occurrences"),
            F.max("n_terms").alias("max_terms"),
        )
    )
