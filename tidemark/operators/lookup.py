"""Enriching rows from a keyed table.

A lookup is a left equi-join on the key, so a miss still gives a row; the
value defaults to NULL (string), an empty map (hash) or an empty array
(list, set, sorted set).  Spark picks the join strategy: it broadcasts the
keyed side only when its estimated size is under the broadcast threshold and
falls back to a shuffle join beyond it, and adaptive execution splits a probe
partition that a hot key makes too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_MAP = "map<string,string>"
EMPTY_ARRAY = "array<string>"

KINDS = ("string", "hash", "list", "set", "zset")


def keyed_table(snapshot: DataFrame, kind: str) -> DataFrame:
    """``(key, value)`` of the store rows of one kind, in the shape a lookup
    returns: text, field map, head-first list, sorted distinct members, or
    members by ascending score (equal scores by member)."""
    if kind not in KINDS:
        raise ValueError(f"unknown value kind {kind!r}; expected one of {KINDS}")
    rows = snapshot.where(F.col("kind") == F.lit(kind))
    if kind == "string":
        value = F.col("text_value")
    elif kind == "hash":
        value = F.col("fields")
    elif kind == "list":
        value = F.col("items")
    elif kind == "set":
        value = F.array_sort(F.array_distinct("items"))
    else:
        value = F.transform(F.array_sort("scored"), lambda e: e["member"])
    return rows.select("key", value.alias("value"))


def _default(kind: str) -> Column:
    if kind == "string":
        return F.lit(None).cast("string")
    if kind == "hash":
        return F.create_map().cast(EMPTY_MAP)
    return F.array().cast(EMPTY_ARRAY)


def lookup(df: DataFrame, table: DataFrame, key: str, kind: str,
           out: str = "value") -> DataFrame:
    """Add ``out``: the value stored under ``df[key]`` in ``table``
    (``key, value``), or the kind's empty value on a miss or NULL key."""
    right = table.select(F.col("key").alias("_lk"), F.col("value").alias("_lv"))
    joined = df.join(right, df[key] == right["_lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), _default(kind))).drop(
        "_lk", "_lv"
    )

