"""Bid jobs: strict decoding, time conversions, 30-second supplier sums,
top-3 suppliers per window and the supplier reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import codec, scalar
from tidemark.operators import lateness, ranking, windows
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

MESSAGE_ID = ["topic", "partition", "offset"]

# Window starts after this time count towards the supplier report.
REPORT_AFTER = "2026-05-05 10:53:00"

# Watermark delays to choose from, in seconds.
WATERMARK_DELAYS = [0, 2, 4, 10, 30, 60, 300, 3600]


def decode_bids(messages: DataFrame) -> DataFrame:
    """Strictly decoded bids with the message id and arrival time kept.

    ``bidtime_text`` is the field as written; ``bidtime`` reads it as UTC.
    """
    decoded = codec.decode_strict(
        messages.select(*MESSAGE_ID, "timestamp", "value"), "value", codec.BID_FIELDS
    )
    return decoded.select(
        *MESSAGE_ID,
        "timestamp",
        F.col("bidtime").alias("bidtime_text"),
        F.to_timestamp("bidtime", codec.BID_TIME_FORMAT).alias("bidtime"),
        "price",
        "supplier",
    )


def bids(spark: SparkSession, root: str) -> DataFrame:
    """All bid messages of both topics, strictly decoded; an unreadable message
    fails the job."""
    use_utc(spark)
    return decode_bids(read_table(spark, root, "bid_messages"))


def supplier_sums(bid_rows: DataFrame, size: str = windows.WINDOW) -> DataFrame:
    """Exact price sum (``total``, decimal) per window and supplier."""
    return windows.window_sum(bid_rows, "bidtime", ["supplier"], "price", size)


def rank_window_suppliers(sums: DataFrame, n: int = 3) -> DataFrame:
    """Top n suppliers of each window: largest sum first, NULL sums last,
    ties to the supplier first in code-point order."""
    return ranking.top_n_per_group(
        sums,
        ["stt"],
        [F.col("total").desc_nulls_last(), F.col("supplier").asc()],
        n,
    )


def top_placements(bid_rows: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` suppliers of every 30-second window by exact spend."""
    return rank_window_suppliers(supplier_sums(bid_rows), n)


def bid_messages_strict_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed bids (event time, price, supplier) with their message id, one row
    per message."""
    return bids(spark, root).select(*MESSAGE_ID, "bidtime", "price", "supplier")


def bid_time_local(spark: SparkSession, root: str) -> DataFrame:
    """Each bid's event time shifted by the fixed eight-hour offset used for
    local display."""
    return bids(spark, root).select(
        *MESSAGE_ID, "bidtime", scalar.shift_millis("bidtime").alias("local_time")
    )


def bid_time_epoch_millis(spark: SparkSession, root: str) -> DataFrame:
    """Each bid's time text read as a +08:00 wall clock, in epoch milliseconds."""
    return bids(spark, root).select(
        *MESSAGE_ID,
        "bidtime_text",
        scalar.epoch_millis_at_offset("bidtime_text").alias("millis"),
    )


def supplier_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Exact spend per 30-second window and supplier, window bounds as text."""
    sums = supplier_sums(bids(spark, root))
    return sums.select(
        F.col("total").cast("double").alias("price"),
        "supplier",
        scalar.bounds_text("stt").alias("stt"),
        scalar.bounds_text("edt").alias("edt"),
    )


def supplier_window_top3_batch(spark: SparkSession, root: str) -> DataFrame:
    """Top three suppliers by spend in every 30-second window."""
    top = top_placements(bids(spark, root))
    return top.select(
        F.col("total").cast("double").alias("price"),
        "supplier",
        "stt",
        "edt",
        F.col("rn").cast("int").alias("rn"),
    )


def supplier_totals(placements: DataFrame, after: str) -> DataFrame:
    """Per supplier, the sum of its placement sums in windows starting
    strictly after ``after``; spend outside the top placements is not
    counted.  Largest totals first (one row per supplier, so the sort is
    small)."""
    kept = placements.where(F.col("stt") > F.to_timestamp(F.lit(after)))
    return (
        kept.groupBy("supplier")
        .agg(F.sum("total").alias("total"))
        .select("supplier", F.col("total").cast("double").alias("total"))
        .orderBy(F.col("total").desc_nulls_last(), F.col("supplier"))
    )


def supplier_top_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, the spend of its top-3 window placements in windows
    starting after the report time; spend outside the top 3 does not count."""
    return supplier_totals(top_placements(bids(spark, root)), REPORT_AFTER)


def supplier_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """All spend per supplier over the whole table."""
    return (
        bids(spark, root)
        .groupBy("supplier")
        .agg(windows.exact_sum("price").alias("total"))
        .select("supplier", F.col("total").cast("double").alias("total"))
    )


def late_bid_report(spark: SparkSession, root: str) -> DataFrame:
    """Bids a 2-second watermark would drop from 30-second windows when both
    topics are read together in arrival order."""
    late = lateness.late_rows(
        bids(spark, root).select(*MESSAGE_ID, "timestamp", "bidtime", "supplier", "price"),
        arrival=["timestamp", *MESSAGE_ID],
        event_time="bidtime",
    )
    return late.select(*MESSAGE_ID, "bidtime", "supplier", "price", "edt")


def top3_revisions(marked: DataFrame, n: int = 3) -> DataFrame:
    """What late bids change in each window's top ``n``, from bids marked with
    ``late``: one row per supplier whose rank or sum differs between the top
    ``n`` of the bids on time (``old_*``) and that of all bids (``new_*``)."""
    on_time = ~F.col("late")
    sums = windows.window_agg(marked, "bidtime", ["supplier"], [
        F.count(F.when(on_time, 1)).alias("on_time"),
        windows.exact_sum(F.when(on_time, F.col("price"))).alias("old_total"),
        windows.exact_sum("price").alias("new_total"),
    ])
    order = lambda total: [F.col(total).desc_nulls_last(), F.col("supplier")]
    old_rn = F.row_number().over(Window.partitionBy("stt").orderBy(F.col("on_time") == 0, *order("old_total")))
    new_rn = F.row_number().over(Window.partitionBy("stt").orderBy(*order("new_total")))
    ranked = sums.select("*", old_rn.alias("old_at"), new_rn.alias("new_at"))
    was = (F.col("old_at") <= n) & (F.col("on_time") > 0)
    now = F.col("new_at") <= n
    placed = ranked.select(
        "stt", "edt", "supplier",
        F.when(was, F.col("old_at")).alias("old_rn"),
        F.when(was, F.col("old_total").cast("double")).alias("old_price"),
        F.when(now, F.col("new_at")).alias("new_rn"),
        F.when(now, F.col("new_total").cast("double")).alias("new_price"),
    )
    same = F.col("old_rn").eqNullSafe(F.col("new_rn")) & F.col("old_price").eqNullSafe(F.col("new_price"))
    return placed.where(~same)


def supplier_top3_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Placements to withdraw, add or correct in the delivered top-3 table once
    late bids are in."""
    marked = lateness.mark_late(
        bids(spark, root).where(F.col("bidtime").isNotNull()),
        arrival=["timestamp", *MESSAGE_ID],
        event_time="bidtime",
    )
    return top3_revisions(marked.drop("edt"))


def watermark_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Bids, windows and spend that each watermark delay would lose, for
    choosing the delay before a stream runs."""
    losses = lateness.losses_by_delay(
        bids(spark, root).select(*MESSAGE_ID, "timestamp", "bidtime", "price"),
        arrival=["timestamp", *MESSAGE_ID],
        event_time="bidtime",
        amount="price",
        delays=WATERMARK_DELAYS,
    )
    return losses.select(
        "delay_s", F.col("late_rows").alias("late_bids"), "late_windows", F.col("lost").cast("double").alias("lost_price")
    )
