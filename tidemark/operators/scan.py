"""Ordered scans that stay parallel under skew.

A scan asks, for every row, something about the rows before it in an order:
the largest event time seen so far, or the latest non-NULL value of the same
key.  ``Window.partitionBy(key)`` would put a hot key — or, with no key, the
whole table — into a single task.  Here all rows are range-partitioned on the
keys and the full order, which cuts them into slices of about equal row
counts wherever a hot key, a busy minute or a far-off time lies:

1. The rows are written once to the shared work folder, then sliced, and the
   slice numbers are written too, so that every later step sees the same cut.
2. The scan runs within ``(group, slice)`` as an ordinary window.
3. Each slice's summary (its max, its last value) is carried into the later
   slices of the group and joined back.  There is one summary per group and
   slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import saved

SLICE = "_slice"


def sliced(df: DataFrame, keys: list[str], order: list[Column], slices: int | None = None) -> DataFrame:
    """``df`` with ``_slice``: contiguous slices of equal row counts along the
    keys and the order.  ``slices`` defaults to the shuffle partitions."""
    place = [*[F.col(k) for k in keys], *order]
    rows = saved(df, "scan-rows")
    ranged = rows.repartitionByRange(slices, *place) if slices else rows.repartitionByRange(*place)
    return saved(ranged.withColumn(SLICE, F.spark_partition_id()), "scan-slices")


def _scan(df: DataFrame, keys: list[str], order: list[Column], summary: Column, step, join, out: str) -> DataFrame:
    """Run ``step`` over the earlier rows of each slice and ``join`` the result
    with what ``step`` gives over the summaries of the earlier slices."""
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = step("_value").over(before(Window.partitionBy(*keys, SLICE).orderBy(*order)))
    carried = step("_summary").over(before(Window.partitionBy(*keys).orderBy(SLICE)))
    carry = df.groupBy(*keys, SLICE).agg(summary.alias("_summary")).select(*keys, SLICE, carried.alias("_carry"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*keys, SLICE]]
    joined = df.withColumn("_within", within).alias("r").join(carry.alias("c"), same, "left")
    return joined.select("r.*", join("_within", "_carry").alias(out)).drop("_within", "_value", SLICE)


def running_max_before(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """``out`` = max of ``value`` over the rows strictly before each row in
    ``order`` (plain ascending columns) within its key group (NULL for the
    first)."""
    cut = sliced(df.withColumn("_value", F.col(value)), keys, order, slices)
    return _scan(cut, keys, order, F.max("_value"), F.max, F.greatest, out)


def last_before(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """``out`` = the latest non-NULL ``value`` among rows strictly before
    each row in ``order`` within its key group (NULL if none).

    ``order`` lists plain ascending columns and must be a total order within
    a group (add a unique tie-break).
    """
    cut = sliced(df.withColumn("_value", F.col(value)), keys, order, slices)
    latest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order)))
    last = lambda c: F.last(c, ignorenulls=True)
    return _scan(cut, keys, order, latest, last, F.coalesce, out)
