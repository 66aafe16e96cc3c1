"""Windowed aggregation on a stream with an aggregate that the caller defines.

Spark's own aggregates are the first choice; this is for the ones it lacks.
The accumulator of each window and key lives in the state store until the
watermark passes the window's end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.windows import WINDOW


@dataclass(frozen=True)
class Aggregate:
    """``start`` is the accumulator of no values, ``add`` takes in one value
    (None for NULL), ``merge`` joins two accumulators and ``result`` gives the
    outcome.  The types are Spark SQL type names."""

    start: Any
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    state_type: str
    result_type: str


def _add_cents(total: int | None, price: float | None) -> int | None:
    return total if price is None else (total or 0) + round(price * 100)


def _merge_cents(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else a + b


# Sum of prices, exact to the cent; NULL when all are NULL.
PRICE_SUM = Aggregate(
    start=None, add=_add_cents, merge=_merge_cents, result=lambda cents: None if cents is None else cents / 100,
    state_type="bigint", result_type="double",
)


def watermarked_aggregate(rows: DataFrame, key: str, value: str, time: str, aggregate: Aggregate,
                          delay: str = "2 seconds", size: str = WINDOW) -> DataFrame:
    """``key, stt, edt, result`` of each closed window and text key (a stream);
    rows without a time belong to no window."""

    def step(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stt, edt, name = int(group[0]), int(group[1]), group[2]
        total = state.get[0] if state.exists else aggregate.start
        if not state.hasTimedOut:
            new = aggregate.start
            for frame in frames:
                for item in frame[value]:
                    new = aggregate.add(new, None if pd.isna(item) else item)
            total = aggregate.merge(total, new)
            watermark = state.getCurrentWatermarkMs()
            if edt > watermark:
                state.update((total,))
                # The window closes once the watermark has passed this time.
                state.setTimeoutTimestamp(max(edt - 1, watermark + 1))
                return
        if state.exists:
            state.remove()
        yield pd.DataFrame({"key": [name], "stt": [stt], "edt": [edt], "result": [aggregate.result(total)]})

    # The window column carries the watermark, so rows of closed windows are dropped.
    windowed = rows.withWatermark(time, delay).select(F.window(time, size).alias("w"), key, value)
    bounds = [F.unix_millis("w.start").alias("stt"), F.unix_millis("w.end").alias("edt")]
    return (
        windowed.select("w", key, value, *bounds).groupBy("stt", "edt", key)
        .applyInPandasWithState(
            step,
            f"key string, stt bigint, edt bigint, result {aggregate.result_type}",
            f"total {aggregate.state_type}",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(F.col("key").alias(key), F.timestamp_millis("stt").alias("stt"),
                F.timestamp_millis("edt").alias("edt"), "result")
    )
