"""Exact search for the largest inner products with M-trees.

A vector of norm n gets one more component, sqrt(m^2 - n^2), where m is the
largest norm of its block.  Between such vectors and a query with a zero there,
the smallest Euclidean distance is the largest inner product, so a metric tree
can search it.  Each block of vectors becomes a tree of pages; a page entry
keeps its covering radius and its distance to the parent.  The search opens
pages in order of their lower bound and skips every distance that the stored
ones already rule out.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import BLOCK_QUERIES, BLOCK_VECTORS, best, blocks_for, matrix, usable_vectors

PAGE = 64
FOUND = "query_id long, vec_id long, score long"


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(-1))


class Node:
    """A page: entries with their distance to the page's routing object; inner
    pages also have a radius and a child per entry."""

    def __init__(self, rows: np.ndarray, to_parent: np.ndarray, radii=None, children=None):
        self.rows, self.to_parent, self.radii, self.children = rows, to_parent, radii, children


def build_node(points: np.ndarray, rows: np.ndarray, parent: int, rng: np.random.Generator) -> Node:
    """Bulk-load a page and all below it around random routing objects."""
    if len(rows) <= PAGE:
        return Node(rows, distances(points[rows], points[parent]))
    routes = rng.choice(rows, min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)
    away = np.stack([distances(points[rows], points[r]) for r in routes])
    nearest = away.argmin(0)
    if len(np.unique(nearest)) == 1:  # copies of one vector: split them evenly
        nearest = np.arange(len(rows)) % len(routes)
    used = np.unique(nearest)
    return Node(
        routes[used],
        distances(points[routes[used]], points[parent]),
        np.array([away[i, nearest == i].max() for i in used]),
        [build_node(points, rows[nearest == i], routes[i], rng) for i in used],
    )


class MetricTree:
    """An M-tree over integer vectors for largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        norms = (self.vectors.astype(float) ** 2).sum(1)
        self.most = norms.max()
        self.points = np.column_stack([self.vectors, np.sqrt(self.most - norms)])
        self.slack = 1e-7 * (1 + self.most**0.5)
        self.root = build_node(self.points, np.arange(len(ids)), 0, np.random.default_rng(7))

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id); of equal scores the smaller ids."""
        point = np.append(query.astype(float), 0.0)
        reach = self.most + point @ point
        top: list[tuple[int, int]] = []  # a heap with the worst in front
        limit = np.inf
        pages = [(0.0, 0, self.root, distances(self.points[:1], point)[0])]
        opened = 0
        while pages:
            bound, _, node, to_route = heappop(pages)
            if bound > limit + self.slack:
                break
            radii = 0.0 if node.radii is None else node.radii
            near = np.abs(to_route - node.to_parent) <= limit + self.slack + radii
            if node.children is None:
                rows = node.rows[near]
                scores = self.vectors[rows] @ query
                if len(top) == k:  # most of a page is worse than all of these
                    good = scores >= top[0][0]
                    rows, scores = rows[good], scores[good]
                for score, vec_id in zip(scores.tolist(), self.ids[rows].tolist()):
                    if vec_id != query_id and (len(top) < k or (score, -vec_id) > top[0]):
                        heappush(top, (score, -vec_id))
                        if len(top) > k:
                            heappop(top)
                if len(top) == k:
                    limit = max(reach - 2 * top[0][0], 0.0) ** 0.5
                continue
            for i, away in zip(np.flatnonzero(near), distances(self.points[node.rows[near]], point)):
                opened += 1
                if (least := max(bound, away - node.radii[i])) <= limit + self.slack:
                    heappush(pages, (least, opened, node.children[i], away))
        return [(score, -vec_id) for score, vec_id in top]


def largest_products(
    table: DataFrame, is_query: Column | str, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    Components x count as floor(scale * x).  ``is_query`` selects queries by
    ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates gets
    all.  Only vectors of equal length are compared.  What ``usable_vectors``
    leaves out takes no part; an empty table gives an empty result.
    """
    vectors = usable_vectors(table, id_column, vector_column, lambda x: F.floor(x * scale).cast("long"))
    vectors = vectors.withColumn("dims", F.size("vector"))
    queries = vectors.where(is_query)
    rows, asked = vectors.count(), queries.count()
    n, m = blocks_for(rows, BLOCK_VECTORS), blocks_for(asked, BLOCK_QUERIES)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = vectors.withColumn("block", part(n)).withColumn("ask", every(m))
    right = queries.withColumn("ask", part(m)).withColumn("block", every(n))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if data.num_rows and asked.num_rows:
            tree = MetricTree(data.column("vec_id").to_numpy(), matrix(data, "vector"))
            for query_id, query in zip(asked.column("vec_id").to_pylist(), matrix(asked, "vector")):
                found += [(query_id, vec_id, score) for score, vec_id in tree.search(query_id, query, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["dims", "block", "ask"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    return best(found, F.desc("score"), k)
