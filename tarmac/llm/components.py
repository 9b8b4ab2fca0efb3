"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of links ``a``, ``b`` that reaches a smaller one.

    Each turn links the neighbours of every node to the smallest of them,
    first the larger neighbours and then the smaller ones.  Both steps keep
    components as they are, and the links end as one star around each
    component's smallest node, after about as many turns as the logarithm of
    the longest path.  A node's neighbours are aggregated or joined, never
    gathered.
    """
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    while not _are_stars(edges):
        edges = stored(_link_smaller(_link_larger(edges)).distinct(), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either larger neighbours only or a single, smaller one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("smaller")).union(edges.select("b", F.lit(1)))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("n")).where("smaller > 0 AND n > 1").isEmpty()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of its neighbours and itself."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("least").alias("a"), F.col("near").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    return edges.join(least, "b").where("a != least").select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select("least", "b"))
