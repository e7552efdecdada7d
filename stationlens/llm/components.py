"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.lineage import freeze


def _toward_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one around it."""
    if only_larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(smallest, "a")
    if only_larger:
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        new = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return new.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is its component's smallest node.

    Links are re-hung on ever smaller neighbours until every node hangs on
    its root; the number of passes grows with the logarithm of the longest
    chain. Each pass is stored in the shared checkpoint folder.
    """
    edges, last = freeze(edges.select("a", "b").where("a <> b").distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last or not state[0]:
            break
        last = state
        edges = freeze(_toward_smallest(_toward_smallest(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
