"""Which rows an event-time watermark drops, computed in batch.

Reading rows in arrival order, the watermark before a row is the largest
event time among the rows that arrived strictly earlier, minus the delay.  A
row whose window has already ended by then (``edt <= W - delay``) is late.
The running maximum over arrival order is an ordered scan with no key; see
``tidemark.operators.scan`` for how it stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.windows import WINDOW, exact_sum, tumble

DELAY_SECONDS = 2


def with_watermark_before(
    df: DataFrame,
    arrival: list[str],
    event_time: str,
    out: str = "_seen_max",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``event_time`` among rows earlier in
    ``arrival`` order."""
    return scan.running_max_before(
        df,
        [],
        [F.col(c) for c in arrival],
        event_time,
        out,
        slices,
    )


def late_rows(
    df: DataFrame,
    arrival: list[str],
    event_time: str,
    delay_seconds: int = DELAY_SECONDS,
    size: str = WINDOW,
    slices: int | None = None,
) -> DataFrame:
    """Rows a watermark of ``delay_seconds`` drops, with their window end
    ``edt``."""
    marked = mark_late(df, arrival, event_time, delay_seconds, size, slices)
    return marked.where("late").drop("late")


def mark_late(
    df: DataFrame,
    arrival: list[str],
    event_time: str,
    delay_seconds: int = DELAY_SECONDS,
    size: str = WINDOW,
    slices: int | None = None,
) -> DataFrame:
    """All rows with their window end ``edt`` and whether a watermark of
    ``delay_seconds`` drops them (``late``, never NULL)."""
    seen = with_watermark_before(df, arrival, event_time, "_seen_max", slices)
    limit = F.col("_seen_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (
        seen.withColumn("edt", tumble(event_time, size).end)
        .withColumn("late", F.coalesce(F.col("edt") <= limit, F.lit(False)))
        .drop("_seen_max")
    )


def losses_by_delay(
    df: DataFrame,
    arrival: list[str],
    event_time: str,
    amount: str,
    delays: list[int],
    size: str = WINDOW,
    slices: int | None = None,
) -> DataFrame:
    """What a watermark would drop under each of ``delays`` (whole seconds):
    ``delay_s, late_rows, late_windows, lost`` (the exact sum of ``amount``).

    A row is late under every delay up to the time between its window's end and
    the largest event time before it, so one ordered scan answers all delays.
    Each window is summed up before the totals, which see one row per window.
    """
    seen = with_watermark_before(df, arrival, event_time, "_seen_max", slices)
    timed = seen.withColumn("edt", tumble(event_time, size).end)
    behind = timed.withColumn("_behind", F.unix_micros("_seen_max") - F.unix_micros("edt"))
    late = lambda d: F.col("_behind") >= F.lit(d * 1_000_000)
    per_window = behind.where(late(min(delays))).groupBy("edt").agg(*[
        c for i, d in enumerate(delays)
        for c in (F.count_if(late(d)).alias(f"_n{i}"), exact_sum(F.when(late(d), F.col(amount))).alias(f"_x{i}"))
    ])
    totals = per_window.agg(F.array(*[
        F.struct(
            F.lit(d).alias("delay_s"),
            F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("bigint").alias("late_rows"),
            F.count_if(F.col(f"_n{i}") > 0).alias("late_windows"),
            F.coalesce(F.sum(f"_x{i}"), F.lit(0)).alias("lost"),
        )
        for i, d in enumerate(delays)
    ]).alias("_rows"))
    return totals.select(F.inline("_rows"))
