"""All-pairs comparison for buckets of vectors that are too large for the comparison window.

A *bucket* holds the vectors that share a key prefix. An oversized bucket is hash-partitioned into
blocks, and each pair of blocks forms a *tile*, which distributes a dense region across tasks. Only
pairs within the bucket's largest cluster (``crowd``) are skipped: that cluster is already connected,
and its neighbour counts are computed exactly (see ``vector_crowds``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

BUCKET_KEYS = ["run", "prefix"]
VECTORS_PER_BLOCK = 2048


def find_oversized_buckets(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Find the buckets of ``(run, prefix, crowd)`` rows where the comparison window may miss pairs.

    ``crowd_blocks`` is the number of blocks for the bucket's ``known_crowd`` cluster, if any, and
    ``blocks`` is the number for its other vectors. ``copies`` is the total number of vectors after
    replication across the bucket's tiles.
    """
    large_cluster_expr = (
        f"if(crowd IS NOT NULL AND count > {window_size}, struct(count, crowd), NULL)"
    )
    cluster_counts = keyed_df.groupBy(*BUCKET_KEYS, "crowd").count()
    return (
        cluster_counts.groupBy(*BUCKET_KEYS)
        .agg(
            expr("sum(count) AS vectors"), expr(f"max({large_cluster_expr}) AS largest")
        )
        .withColumn("others", expr("vectors - nvl(largest.count, 0)"))
        .filter(f"vectors > {window_size} AND others > 0")
        .withColumn("blocks", expr(f"ceil(others / {VECTORS_PER_BLOCK})"))
        .withColumn(
            "crowd_blocks", expr(f"ceil((vectors - others) / {VECTORS_PER_BLOCK})")
        )
        .withColumn("copies", expr("vectors * blocks + others * crowd_blocks"))
        .selectExpr(
            *BUCKET_KEYS,
            "largest.crowd AS known_crowd",
            "blocks",
            "crowd_blocks",
            "copies",
        )
    )


def tiles(keyed_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return sorted ``(run, side, vec_id, vector)`` rows, with one run per tile of ``buckets``.

    A tile's two blocks have ``side`` -1 and 1. A block paired with itself has ``side`` 0.
    """
    in_known_cluster = "crowd = known_crowd"
    block_expr = f"""if({in_known_cluster},
        blocks + pmod(xxhash64(vector), crowd_blocks), pmod(xxhash64(vector), blocks))"""
    paired_blocks_expr = (
        f"sequence(0L, blocks + if({in_known_cluster}, 0, crowd_blocks) - 1)"
    )
    tile_id_expr = (
        "xxhash64(run, prefix, least(block, partner), greatest(block, partner))"
    )
    return (
        keyed_df.join(buckets, BUCKET_KEYS)
        .withColumn("block", expr(block_expr))
        .withColumn("partner", explode(expr(paired_blocks_expr)))
        .selectExpr(
            f"{tile_id_expr} AS run",
            "int(sign(block - partner)) AS side",
            "vec_id",
            "vector",
        )
        .repartition("run")
        .sortWithinPartitions("run", "side")
    )
