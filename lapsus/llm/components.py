"""Connected components of an undirected graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.operators.lineage import checkpointed


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's smallest one: the larger ones (large star) or the smaller ones and itself."""
    if large:
        edges = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    joined = edges.join(least, "node").withColumn("least", F.least("node", "least"))
    if large:
        moved = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionAll(least.select("node", F.col("least").alias("low")))
    return moved.where("node > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, low): the smallest node that each node of `edges` (node, low) is connected with.

    The smallest nodes themselves have no row. Only a count and a sum come to the driver in each round,
    and the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    edges, before = checkpointed(edges.where("node > low").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_000_007)).first()
        if state == before or not state[0]:
            return edges
        edges, before = checkpointed(star(star(edges, True), False)), state
