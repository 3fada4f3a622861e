"""Score documents against every label of a sparse model, without a row per term and label."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from topicmill.plans.joins import lookup_join

# The model is pivoted and joined in bands of up to this many labels, with one column per label.
BAND_LABELS = 32


def band_sums(
    entries_df: DataFrame,
    model_df: DataFrame,
    n_labels: int,
    score: Callable[[str], str],
    keys: Sequence[str] = ("doc_id",),
    **totals: str,
) -> DataFrame:
    """Sum entry scores per document and band into a ``sums`` array starting at ``first_label``.

    ``entries_df`` has the document ``keys`` and a nullable ``term``. ``model_df`` has
    ``(term, label_no, value)`` with zero-based labels; if there are no labels, each document still
    gets a row for label 0. ``score`` maps a value column name to a SQL expression for an entry's
    score, which is 0 where the model has no value. ``totals`` are additional SQL aggregates over
    each document's entries. The last band is zero-padded.
    """
    n_labels = max(n_labels, 1)
    n_bands = math.ceil(n_labels / BAND_LABELS)
    width = math.ceil(n_labels / n_bands)
    value_cols = [f"value_{offset}" for offset in range(width)]
    bands_df = model_df.groupBy("term", expr(f"int(label_no div {width}) AS band")).agg(
        *(
            expr(
                f"max(value) FILTER (WHERE label_no % {width} = {offset}) AS {value_col}"
            )
            for offset, value_col in enumerate(value_cols)
        )
    )
    sums_sql = ", ".join(
        f"coalesce(sum({score(value_col)}), 0)" for value_col in value_cols
    )
    exploded_df = entries_df.withColumn(
        "band", explode(sequence(lit(0), lit(n_bands - 1)))
    )
    return (
        lookup_join(exploded_df, bands_df, ["term", "band"], "left")
        .groupBy(*keys, "band")
        .agg(
            expr(f"array({sums_sql}) AS sums"),
            *(expr(f"{sql} AS {name}") for name, sql in totals.items()),
        )
        .selectExpr(*keys, f"band * {width}L AS first_label", "sums", *totals)
    )


def label_sums(
    entries_df: DataFrame,
    model_df: DataFrame,
    n_labels: int,
    score: Callable[[str], str],
    keys: Sequence[str] = ("doc_id",),
    **totals: str,
) -> DataFrame:
    """Explode ``band_sums`` to one row per document and ``label_no``, with its ``total`` score."""
    return (
        band_sums(entries_df, model_df, n_labels, score, keys, **totals)
        .selectExpr(*keys, "first_label", *totals, "posexplode(sums) AS (place, total)")
        .selectExpr(*keys, "first_label + place AS label_no", "total", *totals)
        .filter(col("label_no") < max(n_labels, 1))
    )
