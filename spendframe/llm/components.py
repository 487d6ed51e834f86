"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them. Needs a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    rest = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in `edges` (a, b): node, component (its smallest node).

    Nodes that only have an edge to themselves, or none, are not returned; nor are null nodes. Alternates
    two steps that keep components whole and shorten every path, until each node points at its
    component's smallest node; the number of passes grows with the logarithm of the longest path.
    Each pass is written out, so nothing before it is ever run again.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark")).first()
        if now == before or not now.n:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        edges, before = stored(_small_star(_large_star(edges)), "components"), now
