"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import saved


def _lowered(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node under its smallest neighbour: the larger ones, or the others."""
    both = links if not larger else links.union(links.select("low", "high"))
    least = saved(both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least")
    joined = both.join(least, both["high"] == least["node"])
    if larger:
        joined = joined.where(F.col("low") > F.col("high"))
        moved = joined.select(F.col("low").alias("high"), F.least("least", "node").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("node", "least")
        )
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Alternates between hanging each node's larger and smaller neighbours under
    its smallest one, which takes a number of rounds that grows with the
    logarithm of the graph's size. Self-links, repeats and nulls are ignored.
    """
    edges = saved(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = saved(_lowered(_lowered(edges, larger=True), larger=False), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )
