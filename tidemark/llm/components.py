"""Connected components of a graph of links, computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Every pass hands each node the smallest label among its
    neighbours and then follows that label one step further, so long chains
    halve.  Labels live in tables of the shared folder, and a node with very
    many links is pre-aggregated before its shuffle.
    """
    both = saved(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")),
        "labels",
    )
    while True:
        old = labels
        near = (
            both.join(old.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowest = old.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = old.select(F.col("node").alias("low"), F.col("component").alias("further"))
        moved = saved(
            lowest.join(jump, "low").select(
                "node",
                F.least("low", "further").alias("component"),
                (F.least("low", "further") < F.col("component")).alias("changed"),
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
