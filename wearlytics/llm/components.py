"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or else its smaller) neighbours to the smallest one near it."""
    pairs = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = pairs.join(least, "a")
    moved = linked.where(F.col("b") > F.col("a")) if larger else linked
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b).

    The component is its smallest node.  Each pass replaces long paths by
    stars, so their number grows with the logarithm of the longest path.  Only
    per-node minima are gathered, so a node with very many links is no burden.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    own = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
