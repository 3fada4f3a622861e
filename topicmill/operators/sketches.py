"""Single-pass approximate statistics for sizing a corpus before feature extraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
)

from topicmill.plans.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Tracking TRACKED_PER_SHARE / min_share items limits each count's error to min_share / 4 of the total.
TRACKED_PER_SHARE = 20


def estimate_vocabulary_sizes(docs: DataFrame, group_column: str) -> DataFrame:
    """Count documents, tokens and approximate distinct ``tokens`` per group and overall (``is_total``)."""
    tokens = docs.select(
        group_column, posexplode_outer("tokens").alias("position", "token")
    )
    group_stats = tokens.groupBy(group_column).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_docs"),
        count("token").alias("n_tokens"),
        hll_sketch_agg("token", REGISTER_BITS).alias("sketch"),
    )
    group_stats = materialize(group_stats).withColumn("is_total", lit(False))
    total_stats = group_stats.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_docs", "n_tokens")),
        hll_union_agg("sketch").alias("sketch"),
        lit(True).alias("is_total"),
    )
    return (
        group_stats.unionByName(total_stats, allowMissingColumns=True)
        .withColumn("approx_distinct", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def find_frequent_tokens(docs: DataFrame, min_share: float) -> DataFrame:
    """Find every token with at least ``min_share`` of all occurrences, and none below half of that.

    Returns ``term, approx_count, n_total``. Only fixed-size sketches are shuffled.
    """
    share_threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("token"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(TRACKED_PER_SHARE / min_share)),
    )
    return (
        docs.select(explode_outer("tokens").alias("token"))
        .filter(col("token").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("term", "approx_count"), "n_total")
        .filter(col("approx_count") >= share_threshold * col("n_total"))
    )
