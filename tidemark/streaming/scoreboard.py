"""Places in the top n of each window, counted per name in a keyed store.

Two tables in hash buckets hold what the stream has brought so far: the sum of every
window and name, and each name's score.  A batch adds to the sums of the windows that
it has rows for, ranks only those again, and moves the scores by the difference
between their new and their old places.  So late rows count, and a place that they
overturn is withdrawn; neither the order of arrival nor the cut into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import windows
from tidemark.operators.ranking import top_n_per_group
from tidemark.sources.buckets import BUCKETS, BucketedTable
from tidemark.streaming import runner

TOTAL = "decimal(38,2)"


def _places(sums: DataFrame, n: int, sign: int) -> DataFrame:
    """One row per place from 1 to ``n`` of each window, to be added to the scores
    (``sign`` 1) or taken away (-1)."""
    top = top_n_per_group(sums, ["stt"], [F.col("total").desc_nulls_last(), F.col("name").asc()], n)
    ranks = [F.when(F.col("rn") == i, sign).otherwise(0).cast("long").alias(f"rank_{i}") for i in range(1, n + 1)]
    priced = F.when(F.col("total").isNotNull(), sign).otherwise(0).cast("long")
    return top.select("name", *ranks, priced.alias("priced"), (F.coalesce("total", F.lit(0)) * sign).cast(TOTAL).alias("total"))


class Scoreboard:
    """Scores of the ``n`` largest sums of each window, kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str, n: int = 3, buckets: int = BUCKETS):
        self.spark, self.n = spark, n
        self.sums = BucketedTable(spark, f"{base}/sums")
        self.store = BucketedTable(spark, f"{base}/scores")
        self.counts = [f"rank_{i}" for i in range(1, n + 1)] + ["priced"]
        self.sums.begin(spark.createDataFrame([], f"key string, stt timestamp, name string, total {TOTAL}"), buckets)
        columns = ", ".join(f"{c} bigint" for c in self.counts)
        self.store.begin(spark.createDataFrame([], f"key string, name string, {columns}, total {TOTAL}"), buckets)

    def apply(self, batch: DataFrame, batch_id: int, name: str, value: str, time: str, size: str = windows.WINDOW) -> None:
        """Take in the rows of one batch; a batch that was taken in before changes nothing."""
        new = windows.window_sum(batch.select(F.col(name).alias("name"), value, time), time, ["name"], value, size)
        new = new.select(F.unix_micros("stt").cast("string").alias("key"), "stt", "name", F.col("total").cast(TOTAL))
        new = new.persist()
        touched = self.sums.touched(new)
        before = self.sums.read(touched, below=batch_id)
        after = before.unionByName(new).groupBy("key", "stt", "name").agg(F.sum("total").cast(TOTAL).alias("total"))
        self.sums.advance(after, touched, batch_id)

        ranked_again = new.select("key").distinct()
        places = lambda sums, sign: _places(sums.join(ranked_again, "key", "left_semi"), self.n, sign)
        moved = places(self.sums.read(touched, below=batch_id + 1), 1).unionByName(places(before, -1))
        # NULL and the empty name share a bucket, not a score.
        moved = self._added(moved.withColumn("key", F.coalesce("name", F.lit("")))).persist()
        changed = self.store.touched(moved)
        scores = self._added(self.store.read(changed, below=batch_id).unionByName(moved))
        placed = sum(F.col(c) for c in self.counts[:-1]) > 0
        self.store.advance(scores.where(placed), changed, batch_id)
        moved.unpersist()
        new.unpersist()

    def _added(self, scores: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in self.counts]
        return scores.groupBy("key", "name").agg(*sums, F.sum("total").cast(TOTAL).alias("total"))

    def scores(self) -> DataFrame:
        """The newest scores: ``name``, how many windows it holds each rank in
        (``rank_1`` and so on), and ``total``, its sums there (NULL if all are NULL)."""
        total = F.when(F.col("priced") > 0, F.col("total"))
        return self.store.read().select("name", *self.counts[:-1], total.alias("total"))


def keep_scores(board: Scoreboard, rows: DataFrame, name: str, value: str, time: str, checkpoint: str,
                size: str = windows.WINDOW, **kwargs) -> StreamingQuery:
    """Stream ``rows`` into a scoreboard; rows without a time belong to no window."""
    take_in = lambda batch, batch_id: board.apply(batch, batch_id, name, value, time, size)
    return runner.each_batch(rows, take_in, checkpoint, **kwargs)
