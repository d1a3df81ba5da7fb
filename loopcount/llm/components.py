"""Connected components of a graph that no task or driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of each node on the least of them (Kiveris et al., 2014).

    ``edges`` has ``a > b``.  Upward, a node hands only its larger neighbours
    over; else only its smaller ones and itself.
    """
    there = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upward:
        there = there.union(edges.select("b", "a"))
    least = there.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = there.join(least, "node")
    if upward:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node with an edge.

    ``edges`` has two columns of one type in either order; null ends, loops and
    repeated edges are passed over.  The least node of a component is not listed.
    """
    a, b = edges.columns
    edges = edges.dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = staged(edges.filter("a != b").distinct(), "edges")
    seen = None
    while True:
        # done when every node hangs on one node that hangs on nothing: then nothing moves any more
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        edges = staged(_stars(_stars(edges, upward=True), upward=False), "edges")
