"""Tumbling event-time windows.

Windows are half-open ``[stt, edt)`` and aligned to the epoch.  Aggregates
run as partial + final aggregation, so each map task pre-combines its rows
before the shuffle and a hot key costs one row per task, not one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "30 seconds"

# Prices carry two decimals; summing them as decimals keeps totals exact to
# the cent and independent of summation order.
PRICE_DECIMAL = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble(time: Column | str, size: str = WINDOW) -> Column:
    return F.window(_col(time), size)


def window_agg(
    df: DataFrame,
    time: str,
    keys: list[str],
    aggs: list[Column],
    size: str = WINDOW,
) -> DataFrame:
    """Group by window and keys; return keys, ``stt``, ``edt`` and aggregates."""
    grouped = df.groupBy(tumble(time, size).alias("w"), *keys).agg(*aggs)
    return grouped.select(
        *keys,
        F.col("w.start").alias("stt"),
        F.col("w.end").alias("edt"),
        *[c for c in grouped.columns if c not in keys and c != "w"],
    )


def window_count(
    df: DataFrame, time: str, keys: list[str], size: str = WINDOW, name: str = "ct"
) -> DataFrame:
    """``COUNT(*)`` per window and keys."""
    return window_agg(df, time, keys, [F.count(F.lit(1)).alias(name)], size)


def exact_sum(value: Column | str, decimal: str = PRICE_DECIMAL) -> Column:
    """Sum of non-NULL values as an exact decimal; NULL when all are NULL."""
    return F.sum(_col(value).cast(decimal))


def window_sum(
    df: DataFrame,
    time: str,
    keys: list[str],
    value: str,
    size: str = WINDOW,
    name: str = "total",
    decimal: str = PRICE_DECIMAL,
) -> DataFrame:
    """Exact decimal sum of ``value`` per window and keys."""
    return window_agg(df, time, keys, [exact_sum(value, decimal).alias(name)], size)
