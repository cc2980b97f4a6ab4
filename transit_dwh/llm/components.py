"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node.

    Stored, because Spark splits the join of a node with very many neighbours only
    if no aggregate lies right below it.
    """
    return stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "least-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = _least(both)
    low = F.least("low", "node")
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), low.alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = _least(down)
    moved = down.join(least, F.col("a") == F.col("node")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges' two columns.

    The component is its smallest node. Alternating star steps shrink the graph
    to one star per component in a number of rounds that grows with the
    logarithm of its size; each round is one pair of joins over the edges, which
    are stored between rounds.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.toDF("node", "component").union(
                edges.select("b", "b").distinct()
            ).toDF("node", "component")
        seen = mark
