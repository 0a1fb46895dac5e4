"""Connected components of a graph given as an edge table, by star contraction.

Every round hangs each node's neighbours on the smallest node known nearby
(first the larger neighbours, then the smaller ones) until only stars are
left; the number of rounds grows with the logarithm of the longest chain.
Edges stay in tables throughout, and a node with very many neighbours costs
an aggregate and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.filter("b > a").join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with an edge; component is its smallest reachable node.

    ``edges`` has two columns of one ordered type, in either direction;
    repeated edges, self-loops and an empty table are fine, edges with a null
    end are ignored.
    """
    x, y = edges.columns[:2]
    edges = edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).filter(
        F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))
    )
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
