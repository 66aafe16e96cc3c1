"""Starting streams and writing their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources import keyed


def start(writer: DataStreamWriter, checkpoint: str, *, until_caught_up: bool = True,
          processing_time: str | None = None, table: str | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint, into the named ``table`` if given.

    ``until_caught_up`` processes everything the source holds and stops
    (``availableNow``), waiting for the end; otherwise the stream runs on a
    ``processing_time`` trigger until stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    begin = lambda w: w.toTable(table) if table else w.start()
    if until_caught_up:
        query = begin(writer.trigger(availableNow=True))
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream failed: {error}")
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return begin(writer)


def append_files(df: DataFrame, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink commits each batch
    exactly once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    return start(writer, checkpoint, **kwargs)


def append_table(df: DataFrame, table: str, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Append a stream to the table named ``table``, whose files lie in ``path``;
    each batch is committed exactly once and can then be read from SQL.

    A session that does not know the table yet gets it with what ``path`` holds."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")
    query = start(df.writeStream.outputMode("append"), checkpoint, table=table, **kwargs)
    spark.catalog.refreshTable(table)
    return query


def each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", **kwargs) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(fn)
    return start(writer, checkpoint, **kwargs)


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one micro-batch's output as ``batch_id=<id>`` under ``base`` and
    return its path; a replayed batch adds an attempt, and readers take one."""
    return keyed.write_numbered(df, base, batch_id, keyed.BATCH, partition_by)


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """All complete batch outputs under ``base`` as one table."""
    return keyed.read_all(spark, base, keyed.BATCH)
