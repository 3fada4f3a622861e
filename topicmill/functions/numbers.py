"""Numeric expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
)

# At or above this threshold, four terms of Stirling's series are accurate to about 1e-11.
STIRLING_THRESHOLD = 8


def _stirling_correction(x: Column) -> Column:
    inv_square = F.pow(x, -2.0)
    return (
        1 / 12 - inv_square * (1 / 360 - inv_square * (1 / 1260 - inv_square / 1680))
    ) / x


def log_rising_factorial(x: Column, n: Column) -> Column:
    """Compute ``ln(x * (x+1) * ... * (x+n-1))`` for positive ``x`` in constant time.

    Multiplies the leading factors directly and approximates the rest with Stirling's series.
    The formula avoids catastrophic cancellation, so it stays precise for counts in the trillions.
    """
    head_product = lit(1.0)
    for i in range(STIRLING_THRESHOLD):
        head_product = head_product * when(n > i, x + i).otherwise(1.0)
    low = x + STIRLING_THRESHOLD
    high = x + n
    n_remaining = n - STIRLING_THRESHOLD
    log_tail = (
        (low - 0.5) * log1p(n_remaining / low)
        + n_remaining * (log(high) - 1)
        + _stirling_correction(high)
        - _stirling_correction(low)
    )
    return log(head_product) + when(n_remaining > 0, log_tail).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a double."""
    return 100.0 * part / total


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
