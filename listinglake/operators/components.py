"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in path length, and a node's neighbours are only ever
aggregated to their minimum, never collected. Before each iteration, every task also contracts the
edges in its own partition, which resolves most small components immediately.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.joins import salted_join
from listinglake.session import register_module_by_value
from listinglake.sources.storage import stage, stage_with_metrics

register_module_by_value(__name__)

# Arrow batches that a task contracts at a time: a million edges at Spark's default batch size.
BATCHES_AT_ONCE = 100
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another node.

    Each component is labelled by its smallest node. ``edges`` must have two columns of the same
    type. Edge direction, duplicates and self-loops are ignored.
    """
    # Stage instead of checkpointing: checkpoints keep Spark's size estimate, which each self-join
    # would square until query planning is dominated by multiplying numbers with millions of digits.
    links = _contract_partitions(edges.toDF("node", "parent").filter("node <> parent"))
    while not _is_star_forest(links):
        links = _contract_partitions(_small_star(stage(_large_star(links))))
    roots = links.selectExpr("parent AS node", "parent").distinct()
    return links.union(roots).toDF("node", "component")


def min_reachable_nodes(edges: np.ndarray, nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(nodes)``, given 2 x n ``edges``."""
    root = np.arange(nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, keeping ``node > parent``."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    )
    joined = salted_join(links, min_neighbours, ["parent"], "node", "left")
    return joined.selectExpr("node", "nvl(smallest, parent) AS parent").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    relinked = links.join(prepare_skew_join_lookup(min_neighbours), "node").selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return relinked.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has one parent and no children, or children and no parent."""
    by_node = links.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, parents)"
    ).groupBy("node")
    degrees = by_node.agg(F.sum("parents").alias("parents"), count("*").alias("links"))
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def _contract_partitions(links: DataFrame) -> DataFrame:
    """Coalesce to about ``EDGES_PER_TASK`` edges per partition and contract each one locally."""
    links, metrics = stage_with_metrics(links, size=count("*"))
    coalesced = links.coalesce(metrics["size"] // EDGES_PER_TASK + 1)
    return stage(coalesced.mapInArrow(_to_stars, links.schema.toNullable()))


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with links from every node to its local component's minimum."""
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "parent") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        root = min_reachable_nodes(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )
