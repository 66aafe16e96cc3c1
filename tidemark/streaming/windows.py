"""Windowed aggregations on streams.

Counts and sums run as one stateful aggregation with an event-time
watermark; a window is emitted once, when the watermark passes its end
(append mode), and its state is then dropped.  Rows that arrive after their
window closed are dropped by the watermark and counted in the query's
progress (``numRowsDroppedByWatermark``).

The top N of each window is ranked after the aggregation.  Where the ranking is
the job's last step, ``top_n_sink`` does it inside ``foreachBatch``: append mode
hands over every closed window whole in one batch, so an ordinary batch ranking
(``WindowGroupLimit``) is exact there and no per-window list has to live in
streaming state.  Where more operators follow, ``top_n_lists`` gives the ranking
as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import windows
from tidemark.streaming import runner

DELAY = "2 seconds"
# Parts in which the names of a window are ranked before the window itself is.
PARTS = 32


def watermarked_counts(view_rows: DataFrame, keys: list[str], word: str = "word",
                       time: str = "click_time", delay: str = DELAY,
                       size: str = windows.WINDOW) -> DataFrame:
    """Closed-window occurrence counts per ``keys`` (a stream)."""
    return windows.window_count(view_rows.withWatermark(time, delay), time, keys, size)


def watermarked_sums(rows: DataFrame, key: str, value: str, time: str,
                     delay: str = DELAY, size: str = windows.WINDOW) -> DataFrame:
    """Closed-window exact sums per key (a stream)."""
    return windows.window_sum(rows.withWatermark(time, delay), time, [key], value, size)


def top_n_sink(sums: DataFrame, rank, out: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Rank each batch of closed windows with ``rank`` (a batch DataFrame
    function) and append its rows, one folder per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(rank(batch), out, batch_id)

    return runner.each_batch(sums, write, checkpoint, **kwargs)


def top_n_lists(rows: DataFrame, key: str, value: str, time: str, n: int = 3, delay: str = DELAY,
                size: str = windows.WINDOW, parts: int = PARTS) -> DataFrame:
    """The ``n`` largest sums of each closed window as a stream: ``w``, the window,
    and ``top``, structs of ``key`` and ``total`` in the order of their rank (NULL
    sums last, ties by ``key``).

    ``w`` carries the watermark, so further windows can be formed over
    ``window_time("w")``.  The keys of a window are ranked in ``parts`` first, each
    a state row of its own; choose more where a window has millions of keys."""
    window = lambda column: F.window(column, size).alias("w")
    sums = rows.withWatermark(time, delay).groupBy(window(time), key).agg(windows.exact_sum(value).alias("total"))
    # Structs sort by their fields from the first on.
    entry = F.struct(F.col("total").isNull().alias("missing"), (-F.col("total")).alias("order"), key, "total")
    first = lambda entries: F.slice(F.array_sort(entries), 1, n).alias("top")
    part = F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")
    best = sums.groupBy(window(F.window_time("w")), part).agg(first(F.collect_list(entry)))
    top = best.groupBy(window(F.window_time("w"))).agg(first(F.flatten(F.collect_list("top"))))
    return top.select("w", F.transform("top", lambda e: F.struct(e[key].alias(key), e["total"].alias("total"))).alias("top"))
