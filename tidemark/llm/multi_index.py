"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately; a cell of the index is a
pair of centroids, so a few centroids give many cells.  A query walks the pairs
in order of their summed distance, taken from a heap, until the cells it has
seen hold the wanted share of all vectors.  The vectors in these cells are
ranked by their exact distance.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import BLOCK_QUERIES, BLOCK_VECTORS, best, blocks_for, matrix, usable_vectors
from tidemark.llm.shared import map_batches
from tidemark.session import saved

FOUND = "query_id long, vec_id long, score double"


def centroids(points: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """k-means from distinct starting points, chosen with a fixed seed."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(7).permutation(distinct)[:k]
    for _ in range(passes):
        nearest = squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all points and all centres."""
    return np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T, 0)


class MultiIndex:
    """Codebooks of both halves and the size of every cell."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.books = [centroids(part, k) for part in self.parts(sample)]
        self.sizes = np.zeros([len(b) for b in self.books], np.int64)

    def parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (squared(p, b).argmin(1) for p, b in zip(self.parts(vectors), self.books))
        return first * len(self.books[1]) + second

    def visited(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Mask of the cells a query walks until they hold ``wanted`` vectors."""
        near = [squared(p, b)[0] for p, b in zip(self.parts(query[None]), self.books)]
        orders = [n.argsort(kind="stable") for n in near]
        (a, b), (first, second) = (n[o] for n, o in zip(near, orders)), orders
        seen = np.zeros(self.sizes.shape, bool)
        heap, held = [(a[0] + b[0], 0, 0)], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            seen[first[i], second[j]] = True
            held += self.sizes[first[i], second[j]]
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return seen.reshape(-1)


def cell_blocks(sizes: np.ndarray) -> tuple[list[tuple[int, int, int]], int]:
    """Deal cells into blocks: (cell, first block, number of blocks), last block.

    Small cells share a block; a cell of very many copies fills several.
    """
    places, block, held = [], 0, 0
    for cell in np.flatnonzero(sizes).tolist():
        size = int(sizes[cell])
        if held and held + size > BLOCK_VECTORS:
            block, held = block + 1, 0
        pieces = blocks_for(size, BLOCK_VECTORS)
        places.append((cell, block, pieces))
        if pieces > 1:
            block, held = block + pieces, 0
        else:
            held += size
    return places, block


def by_length(table: pa.Table, column: str) -> list[tuple[int, np.ndarray, pa.Table]]:
    """Rows whose lists have the same length: the length, their places, the rows."""
    sizes = pc.list_value_length(table.column(column)).to_numpy()
    rows = [(int(d), np.flatnonzero(sizes == d)) for d in np.unique(sizes)]
    return [(d, at, table if len(rows) == 1 else table.take(pa.array(at))) for d, at in rows]


def nearest_vectors(
    table: DataFrame,
    is_query: Column | str,
    k: int = 10,
    share: float = 0.7,
    codes: int = 64,
    sample_rows: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    ``is_query`` selects queries by ``vec_id``.  Codebooks of ``codes``
    centroids are fitted on about ``sample_rows`` vectors; all vectors are
    indexed.  ``share`` of them is visited: 0.7 finds over 0.9 of the true
    neighbours even among vectors without any structure, clustered ones need
    far less.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the
    distance); ties go to the smaller id.  Vectors of each length have an index
    of their own and are neighbours only of each other.  What
    ``usable_vectors`` leaves out takes no part, nor do zero vectors.  An empty
    table gives an empty result.
    """
    vectors = usable_vectors(table, id_column, vector_column, lambda x: x).where(F.exists("vector", lambda x: x != 0))
    vectors = saved(vectors, "vectors")
    lengths = dict(sorted(map(tuple, vectors.groupBy(F.size("vector")).count().collect())))
    if not lengths:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # A part of all vectors, but of each length enough to fill its codebooks.
    shares = [(d, min(1.0, max(sample_rows / sum(lengths.values()), codes / n))) for d, n in lengths.items()]
    parts = F.broadcast(table.sparkSession.createDataFrame(shares, "dims int, part double"))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.col("part") * (1 << 30)
    sample = vectors.join(parts, F.size("vector") == F.col("dims")).where(chosen).select("vector").toArrow()
    indexes = {d: MultiIndex(matrix(part, "vector"), codes) for d, _, part in by_length(sample, "vector")}
    # Cells are numbered through all indexes.
    ends = np.cumsum([i.sizes.size for i in indexes.values()]).tolist()
    firsts = dict(zip(indexes, [0, *ends]))

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            cells = np.zeros(batch.num_rows, np.int64)
            for d, rows, part in by_length(pa.Table.from_batches([batch]), "vector"):
                cells[rows] = firsts[d] + indexes[d].cells(matrix(part, "vector"))
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], ["vec_id", "vector", "cell"])

        return step

    placed = saved(map_batches(vectors, build, "vec_id long, vector array<double>, cell long"), "cells")
    sizes = np.zeros(ends[-1], np.int64)
    for cell, n in placed.groupBy("cell").count().toLocalIterator():
        sizes[cell] = n
    for d, index in indexes.items():
        index.sizes = sizes[firsts[d] :][: index.sizes.size].reshape(index.sizes.shape)
    # The query itself is among the vectors that it visits.
    wanted = {d: max(int(np.ceil(share * n)), min(k + 1, n)) for d, n in lengths.items()}

    places, last = cell_blocks(sizes)
    asked = placed.where(is_query)
    m = blocks_for(asked.count(), BLOCK_QUERIES)
    places = table.sparkSession.createDataFrame(places, "cell long, first long, pieces long")
    left = (
        placed.join(F.broadcast(places), "cell")
        .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces")))
        .select("vec_id", "vector", "cell", "block", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("ask"))
    )
    right = asked.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("place"),
    )

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        queries = {d: part for d, _, part in by_length(asked, "query")}
        for d, _, part in by_length(data, "vector"):
            if d not in queries:
                continue
            ids, cells, points = part.column("vec_id").to_numpy(), part.column("cell").to_numpy() - firsts[d], matrix(part, "vector")
            for query_id, query in zip(queries[d].column("query_id").to_pylist(), matrix(queries[d], "query")):
                rows = np.flatnonzero(indexes[d].visited(query, wanted[d])[cells] & (ids != query_id))
                away = np.sqrt(((points[rows] - query) ** 2).sum(1))
                for i in np.lexsort((ids[rows], away))[:k]:
                    found.append((query_id, ids[rows[i]], away[i]))
        columns = list(zip(*found)) or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    found = left.groupBy("block", "ask").cogroup(right.groupBy("place", "part")).applyInArrow(search, FOUND)
    return best(found, F.col("score"), k)
