"""Connected components of a graph whose edges do not fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a long, b long) the smallest node id of its component.

    Returns (node, component) for nodes that have an edge to another node; an empty
    edge table gives an empty result. Each round links all neighbours of a node to
    the smallest of them, first among larger and then among smaller neighbours,
    until the graph is a set of stars. Every step is a minimum per key, which Spark
    combines before the shuffle, and a join whose skewed keys it can split, so a
    node with very many neighbours is never gathered in one task.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        current = stored(small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
