"""Per-row array expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    from_json,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even inside lambdas."""
    return transform(array(value), body)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def positions(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(items, lambda _, index: index)


def runs(items: Column, is_same_run: Callable[[Column, Column], Column]) -> Column:
    """Return ``(start, size)`` of each maximal run whose adjacent items satisfy ``is_same_run``."""

    def find_runs(items: Column) -> Column:
        starts = F.filter(
            positions(items),
            lambda i: (i == 0) | ~is_same_run(get(items, i - 1), items[i]),
        )
        return let(
            starts,
            lambda starts: transform(
                starts,
                lambda start, run_index: struct(
                    start.alias("start"),
                    (coalesce(get(starts, run_index + 1), size(items)) - start).alias(
                        "size"
                    ),
                ),
            ),
        )

    return let(items, find_runs)


def count_items(items: Column) -> Column:
    """Count each distinct item without a shuffle, returning ``(item, n)`` in ascending order."""
    return let(
        sort_array(items),
        lambda sorted_items: transform(
            runs(sorted_items, lambda left, right: left == right),
            lambda run: struct(
                sorted_items[run["start"]].alias("item"),
                run["size"].cast("long").alias("n"),
            ),
        ),
    )


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def unit(values: Column) -> Column:
    """L2-normalize an array of doubles, leaving zero vectors unchanged."""

    def divide_by_norm(norm: Column) -> Column:
        return transform(values, lambda value: coalesce(try_divide(value, norm), value))

    return let(
        sqrt(total(transform(values, lambda value: value * value))), divide_by_norm
    )


def is_valid_vector(vec: Column | str, dims: int) -> Column:
    """Check whether an array contains exactly ``dims`` finite values. Never returns null."""
    # NaN sorts above infinity, so checking the min and max covers every value.
    all_finite = (array_min(vec) > float("-inf")) & (array_max(vec) < float("inf"))
    # For an absent value, array_contains returns null if and only if the array contains a null.
    no_nulls = ~array_contains(vec, lit(float("inf")).cast("float"))
    return coalesce((size(vec) == dims) & all_finite & no_nulls, lit(False))
