"""Result sinks: JDBC tables, the console, and binding a result to a target
table's columns.

JDBC writes are appends in batches of ``batch_size`` rows; used inside
``foreachBatch`` with a processing-time trigger they flush at most every
trigger interval.  A JDBC append is at-least-once: a replayed micro-batch
appends again, so a target that must not hold repeats needs a unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def bind_columns(df: DataFrame, targets: list[str], transient: tuple[str, ...] = ()) -> DataFrame:
    """Drop ``transient`` columns and rename the rest, by position, to the
    target table's columns (e.g. window bounds ``stt, edt`` to
    ``start, end``)."""
    kept = df.drop(*transient)
    if len(kept.columns) != len(targets):
        raise ValueError(f"{len(kept.columns)} columns to bind to {len(targets)} targets")
    return kept.toDF(*targets)


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 5,
                properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to a JDBC table, ``batch_size`` rows per round trip."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_batches(url: str, table: str, batch_size: int = 5,
                 properties: dict[str, str] | None = None,
                 column_types: str | None = None):
    """A ``foreachBatch`` function appending each micro-batch to a JDBC
    table."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        jdbc_append(batch, url, table, batch_size, properties, column_types)

    return write


def jdbc_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """A JDBC table as a DataFrame; filters on it are pushed to the
    database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def console(df: DataFrame, output_mode: str = "append", truncate: bool = False) -> StreamingQuery:
    """Print every micro-batch of a stream (for watching a job by hand)."""
    return (
        df.writeStream.outputMode(output_mode)
        .format("console")
        .option("truncate", str(truncate).lower())
        .start()
    )
