"""Message topics: read as a table or a stream, and publish to.

A topic is either a Kafka topic (``format="kafka"``, given Spark's Kafka
connector and broker options) or a folder of Parquet files with the columns
Spark's Kafka source produces: ``topic, partition, offset, timestamp, key,
value``.  The folder form replays recorded topics and backs tests; both give
the same DataFrame, so every job downstream is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_glob, table_path

# Input of one micro-batch: bounds the rows and open windows held at once.
BATCH_BYTES = 4 << 30
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", "timestamp", "key",
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, topics: list[str], options: dict[str, str],
               stream: bool = True) -> DataFrame:
    """Several Kafka topics as one table or stream of message texts.

    A stream resumes from the offsets in its checkpoint; with none, it starts
    where ``startingOffsets`` says (``latest`` unless given).
    """
    reader = spark.readStream if stream else spark.read
    opts = {"startingOffsets": "latest"} if stream else {}
    opts.update(options)
    df = reader.format("kafka").option("subscribe", ",".join(topics)).options(**opts).load()
    return _kafka_columns(df)


def kafka_json_stream(spark: SparkSession, topics: list[str], options: dict[str, str],
                      schema, lenient: bool = True, time_formats: dict[str, str] | None = None,
                      stream: bool = True) -> DataFrame:
    """Kafka topics decoded as typed rows, with the message id and arrival
    time kept: leniently (non-objects skipped, bad fields NULL) or strictly
    (an unreadable message fails the query)."""
    from tidemark.functions import codec

    msgs = read_kafka(spark, topics, options, stream).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    if lenient:
        return codec.decode_lenient(msgs, "value", schema, time_formats)
    return codec.decode_strict(msgs, "value", schema)


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None, whole: bool = False) -> DataFrame:
    """Table ``name`` under ``root`` read as a stream of its files.

    The table is ``<name>.parquet``, a file or a folder of part files, with
    parts ``<name>-<part>.parquet`` that may arrive later.  Files come in the
    order of their arrival, at most ``BATCH_BYTES`` per micro-batch unless
    ``max_files_per_trigger`` bounds their number, or all that are there with
    ``whole``.  Jobs with a watermark need the messages in order, too
    (``tidemark.sources.replay``).
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(table_glob(root, name))


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, in the order of the files; at
    most ``BATCH_BYTES`` per micro-batch unless their number is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def of_topics(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the given topics, taken together as one stream or table."""
    return messages.where(F.col("topic").isin(*topics))


def as_messages(df: DataFrame, value: Column, topic: str, batch_id: int = 0) -> DataFrame:
    """Rows shaped as keyless messages of one topic.

    ``partition`` is the Spark partition that made the message and
    ``offset`` counts within it, from a start that rises with ``batch_id``, so
    ``(topic, partition, offset)`` is unique for one publication.
    """
    pid = F.spark_partition_id()
    first = F.lit(batch_id).cast("long") * 2**33
    return df.select(
        F.lit(topic).alias("topic"),
        pid.alias("partition"),
        (first + F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
    )


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder (batch)."""
    messages.write.mode("append").parquet(folder)


def publish_to_kafka(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Write keyless messages to a Kafka topic (batch, at least once)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("topic", topic)
        .options(**options)
        .save()
    )
