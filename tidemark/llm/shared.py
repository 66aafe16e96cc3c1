"""Helpers that several corpus operators use."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that a task turns into Python objects at a time.
SLICE_BYTES = 4 << 20
WHITE_SPACE = re.compile(rb"[ \t-\r]")


def read_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, a file or a folder of parts."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(column: str) -> Column:
    """A text column as bytes, NULL as no bytes; spares Python the decoding."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_batches(
    df: DataFrame, build: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply a function to Arrow batches; ``build`` makes it once per task, so
    models and caches are loaded there and not for every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = build()
        for batch in batches:
            if batch.num_rows:
                yield step(batch)

    return df.mapInArrow(run, schema)


def in_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of ``column`` in one slice hold about ``most``
    bytes; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame, column: str, build: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str
) -> DataFrame:
    """``map_batches`` on slices of bounded text size (see ``in_slices``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = build()
        for batch in batches:
            yield from map(step, in_slices(batch, column))

    return df.mapInArrow(run, schema)


def text_parts(body: bytes, most: int = SLICE_BYTES) -> Iterator[bytes]:
    """A UTF-8 text in parts of about ``most`` bytes, cut at ASCII white space."""
    start = 0
    while len(body) - start > most and (cut := WHITE_SPACE.search(body, start + most)):
        yield body[start : cut.start()]
        start = cut.start()
    yield body[start:]
