"""Join strategies that broadcast tables based on measured size and salt skewed keys."""

import math
import weakref
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from topicmill.plans.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

BROADCAST_SETTING = "spark.topicmill.broadcastBytes"
BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 32
LOOKUP_ROWS_PER_TASK = 1_000_000
# Expected number of sampled rows per full salt bucket when detecting hot keys.
SAMPLES_PER_SALT = 100
# Caps the broadcast list of hot keys. Any key left out has under 1/200,000 of the rows.
MAX_HOT_KEYS = 200_000

_size_cache: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _value_bytes(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        size_sql = f"octet_length({value})"
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size_sql = f"8L * array_size({value})"
    elif isinstance(kind, ArrayType):
        size_sql = f"aggregate({value}, 0L, (n, item) -> n + {_value_bytes('item', kind.elementType)})"
    elif isinstance(kind, StructType):
        size_sql = " + ".join(
            _value_bytes(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    else:
        return "8L"
    return f"8L + coalesce({size_sql}, 0)"


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its in-memory bytes, estimated from its rows."""
    if df not in _size_cache:
        size_sql = " + ".join(
            _value_bytes(f"`{field.name}`", field.dataType) for field in df.schema
        )
        df, n_bytes = materialize_with_metrics(
            df, expr(f"sum({ROW_OVERHEAD_BYTES} + {size_sql})")
        )
        _size_cache[df] = n_bytes or 0
    return df, _size_cache[df]


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and cache its size for reuse across joins."""
    return materialize_with_size(df)[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table from ``prepare_lookup`` is within the broadcast limit."""
    return materialize_with_size(df)[1] <= broadcast_limit(df.sparkSession)


def broadcast_slices(
    df: DataFrame, *key: str, limit: int | None = None
) -> Iterator[pa.Table]:
    """Hash-partition a DataFrame by key into non-empty Arrow tables to broadcast one at a time."""
    df, n_bytes = materialize_with_size(df)
    size_ratio = n_bytes / (limit or broadcast_limit(df.sparkSession))
    n_slices = 1 if size_ratio <= 1 else math.ceil(2 * size_ratio)
    for slice_id in range(n_slices):
        table = df.filter(pmod(xxhash64(*key), lit(n_slices)) == slice_id).toArrow()
        if table.num_rows:
            yield table


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int, uses: str | None = None
) -> DataFrame | None:
    """Return the hash and salt count of keys with over ``rows_per_salt`` rows, or None if none.

    Row counts are estimates, read from the ``uses`` column if given and sampled otherwise. They
    affect only partitioning, never the join result.
    """
    fraction = 1.0 if uses else min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("_key"))
        .agg(
            ceil(F.sum(uses or lit(1)) / (fraction * rows_per_salt))
            .cast("int")
            .alias("_parts")
        )
        .filter("_parts > 1")
        .orderBy(desc("_parts"), "_key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _join_hot_keys(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    """Broadcast-join the hot keys to add their ``_parts`` column or to filter by them."""
    return (
        df.withColumn("_key", xxhash64(*on))
        .join(broadcast(hot_keys), "_key", how)
        .drop("_key")
    )


def _salt(
    skewed_df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate their ``other`` rows once per salt value."""

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return _join_hot_keys(df, on, hot_keys, "left").select(
            *df.columns, salt_expr.alias(salt_col)
        )

    n_salts = coalesce("_parts", lit(1))
    # Include the partition ID so that exact duplicates also spread across salt buckets.
    row_hash = xxhash64(*skewed_df.columns, spark_partition_id())
    return (
        add_salt(skewed_df, pmod(row_hash, n_salts).cast("int")),
        add_salt(other, explode(sequence(lit(0), n_salts - 1))),
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if it fits, which avoids shuffling the facts. Otherwise only its
    hot-key rows are broadcast and the remaining facts are shuffled, a small fraction when joining
    on terms. If even the hot-key rows are too large to broadcast, the hot keys are salted.

    ``uses`` names a lookup column holding the approximate number of facts per key. Without it, the
    facts are checkpointed and then sampled, so that their lineage is computed only once.
    """
    lookup_df, on = prepare_lookup(lookup_df), list(on)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), on, how)
    # Join keys need the same type on both sides to produce the same hash.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(fact_df.schema[key].dataType) for key in on}
    )
    fact_df = fact_df if uses else materialize(fact_df)
    hot_keys = _find_hot_keys(
        lookup_df if uses else fact_df, on, LOOKUP_ROWS_PER_TASK, uses
    )
    if hot_keys is None:
        return fact_df.join(lookup_df.hint("merge"), on, how)
    hot_lookup_df = prepare_lookup(_join_hot_keys(lookup_df, on, hot_keys, "left_semi"))
    if fits_broadcast(hot_lookup_df):
        hot_df = _join_hot_keys(fact_df, on, hot_keys, "left_semi").join(
            broadcast(hot_lookup_df), on, how
        )
        cold_df = _join_hot_keys(fact_df, on, hot_keys, "left_anti").join(
            lookup_df.hint("merge"), on, how
        )
        return hot_df.union(cold_df)
    fact_df, lookup_df = _salt(fact_df, lookup_df, on, hot_keys, "_salt")
    return fact_df.join(lookup_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def salted_join(
    skewed_df: DataFrame, other: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Inner join, salting hot keys in ``skewed_df`` into buckets of about ``rows_per_salt`` rows."""
    hot_keys = _find_hot_keys(skewed_df, on, rows_per_salt)
    if hot_keys is None:
        return skewed_df.join(other, list(on))
    skewed_df, other = _salt(skewed_df, other, on, hot_keys, "_salt")
    return skewed_df.join(other, [*on, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Hot keys are salted into tiles of about ``tile_size`` rows per side, spread across tasks.
    """
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: _find_hot_keys(left, on, tile_size),
        lambda: _find_hot_keys(right, on, tile_size),
    )
    salt_cols = []
    if left_hot_keys is not None:
        left, right = _salt(left, right, on, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys is not None:
        right, left = _salt(right, left, on, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right.hint("merge"), [*on, *salt_cols]).drop(*salt_cols)


def join_totals(df: DataFrame, totals_df: DataFrame, on: str) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate on the same key, without a broadcast.

    Adaptive query execution splits skewed partitions only when the join reads directly from the
    shuffles, so the aggregate is materialized first.
    """
    return df.join(materialize(totals_df), on)


def with_totals(input_df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add aggregates per ``by`` group, or over all rows, without moving a group to a single task."""
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    if not by:
        fields = input_df.agg(*agg_exprs).schema
        input_df, *values = materialize_with_metrics(input_df, *totals.values())
        return input_df.withColumns(
            {
                field.name: lit(value).cast(field.dataType)
                for field, value in zip(fields, values)
            }
        )
    totals_df = input_df.groupBy(struct(*by).alias("_group")).agg(*agg_exprs)
    return (
        input_df.withColumn("_group", struct(*by))
        .join(totals_df, "_group")
        .drop("_group")
    )
