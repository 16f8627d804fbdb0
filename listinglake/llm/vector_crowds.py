"""Exact neighbour counts within vector clusters (``crowd``) too large for the comparison window.

*Core* vectors lie within half the threshold angle of the cluster centroid, so they are all
neighbours of each other and can be counted without comparison. Only the remaining *peripheral*
vectors (``rim``) are compared against the cluster, by matrix multiplication in fixed-size blocks
distributed across tasks. Matches are aggregated immediately, so no pairs are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from listinglake.llm.projection import group_by_dimension, normalize_vectors
from listinglake.operators.grouping import get_top_k_per_key
from listinglake.operators.joins import salted_join
from listinglake.session import register_module_by_value
from listinglake.sources.storage import stage

register_module_by_value(__name__)

CLUSTER_KEYS = ["crowd", "length"]
CENTROID_SAMPLE_SIZE = 64
VECTORS_PER_BLOCK = 256


def crowd_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(vec_id, rows)`` partial counts that sum to the rows of each member's neighbours.

    ``members`` holds distinct ``(crowd, vec_id, vector)`` rows, each representing ``count`` input
    rows. A member's own rows are excluded from its total.
    """
    blocks = stage(_build_blocks(members, threshold))
    cluster_totals = stage(
        blocks.groupBy(*CLUSTER_KEYS).agg(
            expr("sum(if(core, rows, 0)) AS core_rows"), count("*").alias("count")
        )
    )

    def join_on_cluster(left: DataFrame, right: DataFrame) -> DataFrame:
        return salted_join(
            left, right, CLUSTER_KEYS, "block", sizes=cluster_totals, slice_rows=2
        )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_core, block, peripheral_block in zip(
                batch["core"], batch["vectors"], batch["rim"], strict=True
            ):
                ids, counts, vectors = block.values.flatten()
                peripheral_ids, peripheral_counts, peripheral_vectors = (
                    peripheral_block.values.flatten()
                )
                adjacency = (
                    normalize_vectors(peripheral_vectors) @ normalize_vectors(vectors).T
                    >= threshold
                )
                yield pa.record_batch(
                    {"vec_id": peripheral_ids, "rows": adjacency @ counts.to_numpy()}
                )
                if is_core.as_py():
                    yield pa.record_batch(
                        {
                            "vec_id": ids,
                            "rows": peripheral_counts.to_numpy() @ adjacency,
                        }
                    )

    peripheral_blocks = blocks.filter("NOT core").selectExpr(
        *CLUSTER_KEYS, "vectors AS rim"
    )
    pairwise_counts = join_on_cluster(blocks, peripheral_blocks).mapInArrow(
        count_neighbours, "vec_id long, rows long"
    )
    core_blocks = blocks.filter("core").select(*CLUSTER_KEYS, "block", "vectors.vec_id")
    core_counts = join_on_cluster(core_blocks, cluster_totals).select(
        explode("vec_id"), "core_rows"
    )
    self_match_corrections = members.selectExpr("vec_id", "-count")
    return pairwise_counts.union(core_counts).union(self_match_corrections)


def _build_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Group each cluster's ``vectors`` into blocks, separating ``core`` from peripheral vectors.

    The centroid is the mean of a sample. Its accuracy affects only performance, not the counts.
    """
    min_core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    @arrow_udf("array<double>")
    def compute_centroid(samples: pa.Array) -> pa.Array:
        means = [normalize_vectors(sample.values).mean(axis=0) for sample in samples]
        return pa.array(means, pa.list_(pa.float64()))

    @arrow_udf("boolean")
    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for indices, unit_vectors in group_by_dimension(vectors):
            cosines[indices] = (
                unit_vectors * normalize_vectors(centroids.take(indices))
            ).sum(axis=1)
        return pa.array(cosines >= min_core_cosine)

    members = members.withColumn("length", size("vector"))
    grouped_sample = get_top_k_per_key(
        members, CLUSTER_KEYS, [xxhash64("vector")], CENTROID_SAMPLE_SIZE
    ).groupBy(*CLUSTER_KEYS)
    samples = grouped_sample.agg(collect_list("vector").alias("sample"))
    samples_with_counts = samples.join(
        members.groupBy(*CLUSTER_KEYS).count(), CLUSTER_KEYS
    )
    centroids = stage(
        samples_with_counts.select(
            *CLUSTER_KEYS, "count", compute_centroid("sample").alias("centre")
        )
    )
    centroid_lookup = centroids.selectExpr(
        *CLUSTER_KEYS, "centre", f"count div {VECTORS_PER_BLOCK} + 1 AS blocks"
    )
    block_assignments = salted_join(
        members, centroid_lookup, CLUSTER_KEYS, "vector", sizes=centroids
    ).withColumns(
        {
            "core": is_in_core("vector", "centre"),
            "block": expr("pmod(xxhash64(vector), blocks)"),
        }
    )
    return block_assignments.groupBy(*CLUSTER_KEYS, "core", "block").agg(
        collect_list(struct("vec_id", "count", "vector")).alias("vectors"),
        F.sum("count").alias("rows"),
    )
