"""Parquet tables by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """The table's file and the parts ``<name>-<part>.parquet`` appended
    beside it later (as a stream of the table reads them)."""
    return f"{root.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Catalyst prunes columns and pushes
    filters into the scan, so callers select only what they use."""
    return spark.read.parquet(table_glob(root, name))
