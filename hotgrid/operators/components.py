"""Connected components of an edge table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.sources.stored import stored


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it ("large star")."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them ("small star")."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    rest = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its least node.

    Alternating star steps turn each component into a star around its least node
    in a number of rounds that grows with the logarithm of its size. Nodes
    without edges do not appear; loops and repeated edges do no harm.
    """
    a, b = edges.columns
    now = stored(edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
                 .where("a <> b").distinct(), "edges")
    seen = None
    while True:
        now = stored(_among_smaller(_towards_minimum(now)).distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
