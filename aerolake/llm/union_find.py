"""Distributed union-find, using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from aerolake.llm.frames import broadcast_if_small
from aerolake.operators.frames import join_aggregates
from aerolake.sources.scratch import LoopCheckpointer


def union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, the smallest node in its connected component.

    Roots themselves are omitted. Edges point from the larger node to the smaller, and a node's parent is
    its smallest target. Each iteration moves a node's other edges to its parent (union) and points the
    node at its grandparent (path halving). This needs only aggregations and joins, the edge count never
    grows, and no task collects the neighbours of a high-degree node.
    """
    checkpointer = LoopCheckpointer()
    forest = checkpointer.advance(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    n_edges = n_updated = forest.count()
    while n_updated:
        parents = broadcast_if_small(
            forest.groupBy("node").agg(F.min("root").alias("parent")), n_edges
        )
        grandparents = parents.selectExpr("node AS root", "parent AS grandparent")
        with_parent = join_aggregates(
            forest.select("node", "root").distinct(), parents, "node"
        )
        with_grandparent = join_aggregates(
            with_parent, grandparents, "root", how="left"
        )
        forest = checkpointer.advance(
            with_grandparent.selectExpr(
                "IF(root = parent, node, root) AS node",
                "IF(root = parent, coalesce(grandparent, parent), parent) AS root",
                "root != parent OR grandparent IS NOT NULL AS moved",
            )
        )
        n_edges, n_updated = forest.agg(count("*"), count_if("moved")).first()
    return forest.select("node", "root")
