"""Vector searches of a stated set of queries, block by block.

Vectors and queries are dealt into blocks of bounded size, and every task
compares one block of vectors with one block of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 5_000


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, transform: Callable[[Column], Column]) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part.

    Left out are rows without an id and vectors that are NULL, empty or hold a
    NULL or non-finite component.  Rows that share an id count once, with their
    smallest vector.
    """
    vector = F.col(vector_column)
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & fine)
        .select(F.col(id_column).cast("long").alias("vec_id"), F.transform(vector.cast("array<double>"), transform).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def blocks_for(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column whose lists have one length, as rows of a matrix."""
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best(found: DataFrame, order: Column, k: int) -> DataFrame:
    """The ``k`` first of every query with their ``rank``; ties to the smaller id."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
