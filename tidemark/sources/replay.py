"""Recorded message topics replayed in the order in which the messages arrived.

The files of a recorded table hold messages in any order, while a stream takes one
file after the other.  A watermark would then run ahead and drop rows that were on
time.  So the messages are range-partitioned by arrival once, into files whose order
(by modification time, which file streams follow) is the order of arrival; a stream
over them sees every message after all earlier ones, whatever it takes per batch.

Each batch of new input becomes one folder of the replay topic, published by a
single rename, so an interrupted run leaves nothing half-written to be read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import keyed, messages
from tidemark.sources.tables import table_glob
from tidemark.streaming import runner

ARRIVAL = ["timestamp", "topic", "partition", "offset"]
PLACE = "_place"
# Spark's increasing ids count within a partition below this bit.
PARTITION_BIT = 33


def publish(rows: DataFrame, topic: str, batch_id: int = 0, slices: int | None = None) -> None:
    """Add messages to a replay topic in order of arrival, once per ``batch_id``,
    in ``slices`` files (by default as many as Spark finds fit)."""
    spark, target = rows.sparkSession, f"{topic}/batch={batch_id:012d}"
    jvm, target_path, fs = keyed.file_system(spark, target)
    if fs.exists(target_path):
        return
    ranged = rows.repartitionByRange(slices, *ARRIVAL) if slices else rows.repartitionByRange(*ARRIVAL)
    staged = f"{topic}-staged/{uuid.uuid4().hex[:12]}"
    ranged.sortWithinPartitions(*ARRIVAL).withColumn(PLACE, F.monotonically_increasing_id()).write.parquet(staged)

    path = jvm.org.apache.hadoop.fs.Path
    earlier = sorted(keyed.folders(spark, topic, "batch").items())
    newest = max((f.getModificationTime() for f in fs.listStatus(path(earlier[-1][1]))), default=0) if earlier else 0
    files = sorted(f.getPath().toString() for f in fs.listStatus(path(staged)) if f.getPath().getName().startswith("part-"))
    first = max(newest + 1, int(time.time() * 1000) - len(files))
    for i, file in enumerate(files):
        fs.setTimes(path(file), first + i, -1)
        if fs.getFileStatus(path(file)).getModificationTime() != first + i:
            raise RuntimeError(f"{topic} must lie in a file system that keeps modification times")
    fs.mkdirs(path(topic))
    if not fs.rename(path(staged), target_path):
        raise RuntimeError(f"cannot publish {target}")


def numbered(topic: DataFrame) -> DataFrame:
    """A replay topic published at once, with ``replay_offset``: each message's
    place in the order of arrival, from 0."""
    piece = F.shiftright(PLACE, PARTITION_BIT)
    sizes = topic.groupBy(piece.alias("_piece")).count().collect()  # one row per file
    starts, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_piece"]):
        starts.append((row["_piece"], total))
        total += row["count"]
    begin = topic.sparkSession.createDataFrame(starts, "_piece long, _start long")
    within = F.col(PLACE) - F.shiftleft("_piece", PARTITION_BIT)
    placed = topic.withColumn("_piece", piece).join(F.broadcast(begin), "_piece")
    return placed.withColumn("replay_offset", F.col("_start") + within).drop("_piece", "_start", PLACE)


def ordered_stream(spark: SparkSession, root: str, name: str, base: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Message table ``name`` as a stream in order of arrival, replayed from a topic
    under ``base``.  Files that the table has gained since the last call are added
    after all messages replayed before.

    With ``max_files_per_trigger`` the new messages are cut into as many slices as
    the table has files, and a batch takes so many of them."""
    table = messages.table_stream(spark, root, name, whole=True)
    slices = len(spark.read.parquet(table_glob(root, name)).inputFiles()) if max_files_per_trigger else None
    topic = f"{base}/replay"
    runner.each_batch(table, lambda rows, batch_id: publish(rows, topic, batch_id, slices), f"{base}/replay-checkpoint")
    return messages.folder_stream(spark, f"{topic}/batch=*", table.schema, max_files_per_trigger)
