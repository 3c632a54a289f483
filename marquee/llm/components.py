"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Each round hangs the larger neighbours of a node below its smallest neighbour, then the smaller ones too,
    so every component shrinks to a star in about as many rounds as its size has binary digits.  Rounds are
    written to the shared folder.  Loops count as nodes of their own.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    now = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # a star has one smaller neighbour for each node, and that has none itself
        smallest = now.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        tops = now.select(F.col("b").alias("a")).distinct()
        if smallest.where("n > 1").isEmpty() and tops.join(smallest, "a", "left_semi").isEmpty():
            break
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        now = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                    .union(small.select("a", F.col("least").alias("b"))).distinct(), "edges")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = stars.union(stars.select("component", "component")).union(loops)
    return named.groupBy("node").agg(F.min("component").alias("component"))
