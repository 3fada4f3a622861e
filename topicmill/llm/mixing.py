"""Mix sources to target weights by upsampling and downsampling whole documents.

Sizes are summed per source, a budget is allocated across the sources, and each allocation sets the
source's sampling rate. A document appears ``floor(rate)`` times, plus once more with probability
equal to the fractional part. Sampling uses a hash of the document id, so the mix is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from topicmill.llm.chunks import unique_column_name
from topicmill.llm.words import WORD_PATTERN
from topicmill.plans.joins import lookup_join
from topicmill.plans.ordering import number_rows
from topicmill.plans.workspace import materialize

PLAN_COLUMNS = ("source_size", "target", "rate")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` (words or tokens) into ``(source, source_size)``, including the null source."""
    return docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` round-robin to the sources, ordered by code point with nulls last."""
    flagged = sources.withColumn("is_null", col("source").isNull())
    numbered = number_rows(flagged, ["is_null", "source"], "weight").drop("is_null")
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return numbered.withColumn(
        "weight", weight_array[(col("weight") % len(weights)).cast("int")]
    )


def plan_mix(
    sources: DataFrame, budget_share: float = 1.5, max_repeats: float = 2
) -> DataFrame:
    """Return ``(source, source_size, target, rate)`` for each ``(source, source_size, weight)``.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed by weight to any
    sources below their cap. Empty sources and those with a null or non-positive weight get 0.
    """
    sources = materialize(sources.select("source", "source_size", "weight"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped
    target = least(cap, weight * scale)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def count_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan columns and ``n_copies``, the count in the mix, to each ``(doc_id, source)``.

    Columns of the same name are overwritten; others pass through. Sources missing from the plan get
    no copies. Rows with the same ``doc_id``, including null, get the same random draw. Empty input
    produces empty output.
    """
    join_key = unique_column_name(docs, "_source")
    plan_col = unique_column_name(docs, "_plan")
    plan_lookup = plan.select(
        struct("source").alias(join_key), struct(*PLAN_COLUMNS).alias(plan_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, struct("source")), plan_lookup, [join_key], "left"
    )
    joined = joined.withColumns({name: col(plan_col)[name] for name in PLAN_COLUMNS})
    rate = coalesce("rate", lit(0.0))
    draw = shiftrightunsigned(xxhash64(lit("mix"), lit(seed), "doc_id"), 11) / 2.0**53
    n_copies = floor(rate) + (draw < rate - floor(rate)).cast("long")
    return joined.withColumn("n_copies", n_copies).drop(join_key, plan_col)


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row according to ``count_copies``, adding a 1-based ``copy`` index."""
    packed = docs.select("doc_id", "source", struct("*").alias("row"))
    sampled = count_copies(packed, plan, seed).filter("n_copies > 0")
    copy_col = unique_column_name(docs, "_copy")
    copies = sampled.select(
        "row.*", explode(sequence(lit(1), "n_copies")).alias(copy_col)
    )
    return copies.withColumn("copy", col(copy_col)).drop(copy_col)
