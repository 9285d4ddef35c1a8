"""Connected components of large graphs, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or other) neighbours on the smallest node around it. Edges may repeat."""
    link = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    if larger:
        near = edges.select(F.inline(F.array(link("a", "b"), link("b", "a"))))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a")
    if larger:
        hung = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = moved.select(F.inline(F.array(link("b", "m"), link("a", "m"))))
    return hung.filter("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node of ``edges`` (a, b).

    Each round links nodes to the smallest one nearby, so even long chains
    shrink in a number of rounds that grows with the logarithm of their length.
    Nodes that are their own component are left out. Loops, repeated edges and
    NULL ends do no harm.
    """
    edges = edges.select("a", "b").filter("a != b")
    known = None
    while True:
        edges = _star(_star(edges, larger=True), larger=False).distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == known:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        known = now
