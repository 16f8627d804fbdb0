"""PageRank over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from listinglake.operators.ordered import find_hot_keys
from listinglake.session import task_count
from listinglake.sources.storage import checkpoint, checkpoint_with_metrics

# With smaller tasks, startup overhead would dominate every iteration.
LINKS_PER_TASK = 50_000


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``(node, score, in_links, out_links)`` from distinct ``(source, target)`` edges.

    Dangling nodes distribute their score evenly over all nodes, so scores sum to 1. Edges are
    partitioned once, and only scores are shuffled in each iteration. To avoid skew, hub edges are
    not repartitioned; the hub scores (at most ``MAX_HOT_KEYS``) are broadcast instead.
    """
    edges = checkpoint(edges.toDF("node", "target"))
    endpoints = edges.selectExpr(
        "stack(2, node, 0L, 1L, target, 1L, 0L) AS (node, inward, outward)"
    )
    degrees = [F.sum("inward").alias("in_links"), F.sum("outward").alias("out_links")]
    nodes, graph_size = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(*degrees),
        nodes=count("*"),
        links=F.sum("out_links"),
    )
    hubs = find_hot_keys(edges, ["node"])
    is_hub = hubs.test(["node"])
    num_partitions = task_count(
        edges.sparkSession, graph_size["links"] or 0, LINKS_PER_TASK
    )
    with_out_degree = edges.filter(~is_hub).join(nodes.drop("in_links"), "node")
    non_hub_edges = with_out_degree.repartition(num_partitions, "node").persist()
    hub_edges = edges.filter(is_hub).join(
        broadcast(nodes.filter(is_hub).drop("in_links")), "node"
    )

    # A node's score is the uniform ``base_score`` plus the damped ``inflow`` from incoming edges.
    num_nodes = max(graph_size["nodes"], 1)
    base_score = 1 / num_nodes
    inflows = nodes.selectExpr("node", "0D AS inflow")
    try:
        for _ in range(iterations):
            contributions = non_hub_edges.join(
                inflows.hint("shuffle_hash"), "node", "left"
            )
            if hubs.hashes:
                contributions = contributions.union(
                    hub_edges.join(broadcast(inflows.filter(is_hub)), "node", "left")
                )
            inflow = expr(
                f"{damping}D * sum(({base_score!r}D + nvl(inflow, 0)) / out_links) AS inflow"
            )
            inflows, metrics = checkpoint_with_metrics(
                contributions.groupBy(col("target").alias("node")).agg(inflow),
                mass=F.sum("inflow"),
            )
            base_score = (1 - (metrics["mass"] or 0)) / num_nodes
    finally:
        non_hub_edges.unpersist()
    return nodes.join(inflows, "node", "left").selectExpr(
        "node", f"{base_score!r}D + nvl(inflow, 0) AS score", "in_links", "out_links"
    )
