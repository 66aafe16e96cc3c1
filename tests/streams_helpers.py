"""Building small Kafka-shaped tables for stream tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE_SCHEMA = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.string()),
])


def write_messages(path, rows):
    """rows: (topic, partition, offset, arrival datetime, value)."""
    cols = list(zip(*rows)) if rows else [[]] * 5
    table = pa.table({
        "topic": pa.array(cols[0], pa.string()),
        "partition": pa.array(cols[1], pa.int32()),
        "offset": pa.array(cols[2], pa.int64()),
        "timestamp": pa.array([t.replace(tzinfo=dt.timezone.utc) for t in cols[3]], pa.timestamp("us", tz="UTC")),
        "key": pa.array([None] * len(cols[0]), pa.binary()),
        "value": pa.array(cols[4], pa.string()),
    })
    pq.write_table(table, path)


def write_table(path, table):
    pq.write_table(table, path)
