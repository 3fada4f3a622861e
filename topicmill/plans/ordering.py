"""Global and per-group ranking without moving a whole table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from topicmill.functions import arrays
from topicmill.plans.workspace import materialize_with_metrics

# monotonically_increasing_id() stores the position within a partition in this many low bits.
POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers beginning at ``start``.

    Range partitions are sorted in parallel and checkpointed, and only their sizes are collected.
    """
    partition_id = shiftright(output_col, POSITION_BITS).cast("int")
    sorted_df, max_partition_id = materialize_with_metrics(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id()),
        F.max(partition_id),
    )
    if not max_partition_id:
        return sorted_df.withColumn(output_col, col(output_col) + start)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max_partition_id)), initial=start
    )
    position = col(output_col).bitwiseAND((1 << POSITION_BITS) - 1)
    return sorted_df.withColumn(
        output_col, arrays.array_literal(list(offsets), "long")[partition_id] + position
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a large group
    contributes at most ``n`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
