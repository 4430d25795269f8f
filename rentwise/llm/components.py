"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b: long) the smallest node it is connected with.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step is
    an aggregation and a join on the node, so no task holds a whole component;
    the edges shrink to stars in a number of steps that grows with the
    logarithm of the longest path.  Returns ``node, component``; a node without
    edges has no row.  Loops and repeated edges do no harm.
    """
    e = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        e = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = e.join(e.groupBy("a").agg(F.min("b").alias("m")), "a")
        e = low.select("a", F.col("m").alias("b")).unionByName(low.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        e = materialize(e.distinct())
        ends = e.select(F.col("a").alias("node"), F.lit(1).alias("upward")).unionByName(e.select(F.col("b").alias("node"), F.lit(0).alias("upward")).distinct())
        if ends.groupBy("node").agg(F.sum("upward").alias("up"), F.count("*").alias("n")).where("up > 1 or (up = 1 and n > 1)").isEmpty():
            centres = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
