"""Graph algorithms on DataFrames of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit, when

from aerolake.operators.frames import join_aggregates
from aerolake.operators.kernels import label_components
from aerolake.sources.scratch import LoopCheckpointer, materialize

_DANGLING_NODES_KEY = -1
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Find the connected components of an undirected graph, given as integer or string columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node connected to it. The smallest node of each
    component is omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", which shorten paths geometrically. Each is an aggregation and a join, so no task
    collects all neighbours of a high-degree node. Between rounds, each task contracts its edges locally.
    """
    links = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )
    links = links.distinct()
    checkpointer = LoopCheckpointer()
    while True:
        links = checkpointer.advance(_contract_locally(links, edges_per_chunk))
        num_edges, converged = _check_convergence(links)
        if converged:
            return links
        # Larger partitions allow more local contraction, so coalesce to about one full chunk per task.
        links = (
            _small_star(_large_star(links))
            .distinct()
            .coalesce(math.ceil(num_edges / edges_per_chunk))
        )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect every link to the smallest neighbour of its target."""
    with_parents = join_aggregates(
        links,
        _parents(links).withColumnRenamed("node", "component"),
        "component",
        how="left",
    )
    return with_parents.selectExpr("node", "coalesce(parent, component) AS component")


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and all its smaller neighbours, to the smallest of them."""
    with_parents = join_aggregates(links, _parents(links), "node")
    return with_parents.selectExpr(
        "IF(component = parent, node, component) AS node", "parent AS component"
    )


def _parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("parent"))


def _check_convergence(links: DataFrame) -> tuple[int, bool]:
    """Return the link count and whether the links form stars: one link per node, to a target that has none."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, links, is_target)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("is_target").alias("is_target")
    )
    return node_stats.selectExpr(
        "coalesce(sum(links), 0)", "count_if(links + is_target > 1) = 0"
    ).first()


def _contract_locally(links: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of a partition's links with star graphs that preserve connectivity."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "component") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        roots = label_components(
            *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2), len(nodes)
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {
                "node": nodes.take(non_root_idx),
                "component": nodes.take(roots[non_root_idx]),
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for batch in batches:
            for offset in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(offset, edges_per_chunk))
                chunk_size += len(chunk[-1])
                if chunk_size >= edges_per_chunk:
                    yield contract_chunk(chunk)
                    chunk, chunk_size = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return links.mapInArrow(contract_partition, links.schema.toNullable())


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over ``source``, ``target`` and ``weight``, for non-negative integer node IDs.

    Returns ``node``, its ``incoming`` weight and its ``score``. Dangling nodes (no outgoing edges) distribute
    their score uniformly over all nodes. Their total is tracked as one virtual node (Ipsen and Selee, "PageRank
    Computation, with Special Attention to Dangling Nodes"), so an iteration is a single join and
    aggregation, with no blocking global sum.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, sent, received)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("outgoing"), F.sum("received").alias("incoming"))
    )
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("outgoing") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.select("node", "incoming", lit(0.0).alias("score"))

    node = col("node")
    uniform_score = when(
        node == _DANGLING_NODES_KEY, num_dangling / num_nodes
    ).otherwise(1 / num_nodes)
    virtual_node = edges.sparkSession.range(
        _DANGLING_NODES_KEY, _DANGLING_NODES_KEY + 1, numPartitions=1
    )
    scores = nodes.select(node).union(virtual_node).withColumn("score", uniform_score)
    edge_transitions = (
        edges.join(nodes.selectExpr("node AS source", "outgoing"), "source")
        .join(nodes.selectExpr("node AS target", "outgoing = 0 AS dead_end"), "target")
        .selectExpr(
            "source",
            f"explode(IF(dead_end, array(target, {_DANGLING_NODES_KEY}), array(target))) AS target",
            "weight / outgoing AS chance",
        )
    )
    dangling_transitions = scores.select(lit(_DANGLING_NODES_KEY), node, "score")
    transitions = materialize(edge_transitions.union(dangling_transitions))

    checkpointer = LoopCheckpointer()
    for iteration in range(1, iterations + 1):
        # The aggregation leaves scores partitioned by node, which is the join key of the next iteration.
        scores = (
            transitions.join(scores.hint("shuffle_hash"), expr("source = node"))
            .groupBy(col("target").alias("node"))
            .agg(expr("sum(score * chance) AS inflow"))
            .select(
                node,
                (uniform_score * (1 - damping) + col("inflow") * damping).alias(
                    "score"
                ),
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = checkpointer.advance(scores)
    return nodes.join(scores, "node").select(node, "incoming", "score")
