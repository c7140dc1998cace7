"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node of an edge (``a``, ``b``).

    Each round first hangs a node's larger neighbours on its smallest one, then all its
    smaller neighbours and itself.  Both steps only aggregate and join, so a node with very
    many edges is no burden on one task.  Rounds end when every tree has depth one,
    which takes about the logarithm of the longest path.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = edges.where("a != b").select(pair(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        parent = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        hung = larger.join(parent, F.col("a") == F.col("at")).select(F.explode(F.array(pair(F.col("a"), F.col("low")), pair(F.col("b"), F.col("low")))).alias("e")).select("e.*")
        edges = written(hung.where("a != b").distinct(), "components")
        deep = edges.alias("x").join(edges.alias("y"), F.col("x.b") == F.col("y.a"), "left_semi")
        twice = edges.groupBy("a").count().where("count > 1")
        if deep.isEmpty() and twice.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
