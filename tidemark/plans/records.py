"""Text record jobs: typing text fields by a declared schema, text arrays as
typed arrays, multisets, maps and rows, and cutting time fractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import convert, scalar
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

# Declared scalar types of the text record columns.
RECORD_SCHEMA = [
    ("c_bool", "boolean"),
    ("c_tinyint", "tinyint"),
    ("c_smallint", "smallint"),
    ("c_int", "int"),
    ("c_bigint", "bigint"),
    ("c_float", "float"),
    ("c_double", "double"),
    ("c_decimal", "decimal(8,3)"),
    ("c_date", "date"),
    ("c_time", "time"),
    ("c_timestamp", "timestamp"),
]
ROW_FIELDS = [("id", "int"), ("word", "string"), ("amount", "double")]


def records(spark: SparkSession, root: str) -> DataFrame:
    """The text records to type."""
    use_utc(spark)
    return read_table(spark, root, "text_records")


def text_records_typed(spark: SparkSession, root: str) -> DataFrame:
    """Each record's scalar text fields typed by the declared schema."""
    return records(spark, root).select(
        "record_id",
        *[convert.to_scalar(c, t).alias(c) for c, t in RECORD_SCHEMA],
    )


def text_int_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each record's integer texts as an integer array, order and repeats kept."""
    return records(spark, root).select("record_id", convert.int_array("int_texts").alias("ints"))


def text_multisets(spark: SparkSession, root: str) -> DataFrame:
    """Each record's bag of integer texts as a map of value to occurrence count."""
    return records(spark, root).select("record_id", convert.multiset("bag_texts").alias("bag"))


def text_pair_maps(spark: SparkSession, root: str) -> DataFrame:
    """Each record's alternating key/value texts as an integer map, the last
    value of a key winning."""
    return records(spark, root).select("record_id", convert.pair_map("pair_texts").alias("pairs"))


def text_struct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each record's three texts typed by position as a row (id, word, amount)."""
    return records(spark, root).select(
        "record_id", convert.positional_row("row_texts", ROW_FIELDS).alias("row")
    )


def strip_time_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Each record's timestamp text cut before its fractional seconds."""
    return records(spark, root).select(
        "record_id", scalar.strip_fraction("c_timestamp").alias("stripped")
    )
