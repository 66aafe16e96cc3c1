"""Rankings: top N of each group and a global top k.

``top_n_per_group`` filters on ``row_number``, which Spark plans as a
``WindowGroupLimit``: every map task keeps only its local top N per group
before the shuffle, so a group that holds a third of the rows still ships
only N rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    n: int,
    rank: str = "rn",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken
    by ``order`` itself to make the result deterministic)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top k (planned as a take-ordered, a bounded heap per task)."""
    return df.orderBy(*order).limit(k)
