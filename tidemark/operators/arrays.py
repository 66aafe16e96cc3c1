"""Array-shaped results: the first n values of each sorted group as
parallel arrays, unnesting such arrays in step, and one row per element of a
ranked list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ranking import top_n_per_group


def group_array_limit(df: DataFrame, keys: list[str], order: list[Column],
                      cols: list[str], n: int) -> DataFrame:
    """Per group, the first ``n`` values of ``cols`` in ``order``, as one
    array per column (parallel).  The order is carried inside the array, as
    an aggregate does not keep the input's order.

    ``order`` lists ascending columns (negate a value to sort it
    descending).  Rows are ranked first (a per-task top ``n`` before the
    shuffle), so no collected list holds more than ``n`` entries.
    """
    ranked = top_n_per_group(df, keys, order, n, "_rank")
    entry = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                     *[F.col(c) for c in cols])
    grouped = ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_top"))
    return grouped.select(*keys, *[F.transform("_top", _field(c)).alias(c) for c in cols])


def _field(name: str):
    return lambda e: e[name]


def array_join_zip(df: DataFrame, arrays: list[str]) -> DataFrame:
    """Unnest several arrays in step (element i of each on row i), keeping
    the other columns; not a product of the arrays."""
    others = [c for c in df.columns if c not in arrays]
    return df.select(*others, F.inline(F.arrays_zip(*[F.col(a) for a in arrays])))


def flatten_ranked(df: DataFrame, list_col: str, rank: str = "rank") -> DataFrame:
    """One row per element of a ranked list, with its 1-based rank."""
    others = [c for c in df.columns if c != list_col]
    exploded = df.select(*others, F.posexplode(list_col).alias("_pos", "_item"))
    item_type = exploded.schema["_item"].dataType
    items = ["_item.*"] if isinstance(item_type, T.StructType) else [F.col("_item").alias(list_col)]
    return exploded.select(*others, (F.col("_pos") + 1).alias(rank), *items)
