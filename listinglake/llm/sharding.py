"""Partition documents with a k-d tree into shards of equal byte size, clustered by metadata.

Each node covers a range of shard numbers and is split along its widest dimension at the
byte-weighted median, until every leaf is a single shard. A node with an odd number of shards is
split at the nearest quantile that gives each side a whole number of shards.

All nodes at a level are split with a single range-partitioned sort of narrow rows. The prefix sum
of bytes in that order gives exact weighted medians, and the work is balanced across tasks
regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from listinglake.operators.joins import prepare_key_filter, salted_join
from listinglake.session import register_module_by_value, task_count
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import stage, stage_with_metrics, stage_result

register_module_by_value(__name__)

# Per-document overhead for the id, added to the size of the text.
ID_BYTES = 8
# Duplicate texts are treated as one point as long as they fit in this fraction of a shard.
MAX_GROUP_FRACTION = 0.002
POINTS_PER_TASK = 50_000
# Limits the size of the per-node tables, which are collected to the driver and broadcast.
MAX_SHARDS = 1_000_000


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` per row, with 0-based slots in id order.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Numeric ``dimensions``
    are scaled by their range, with null and non-finite values sorted first. Other dimensions are
    categorical, with null as its own category. Ties are broken by a hash of the text, so even a
    source that holds a third of the rows can be split like any other.

    Duplicate texts go to the same shard, using the metadata of one of them, unless their total size
    exceeds both the largest document and MAX_GROUP_FRACTION of a shard. Shard sizes then differ
    from the mean by at most the size of the largest point. Some shards are empty if there are too
    few points or a text is larger than a shard.

    Null text counts as zero bytes, each duplicate row gets its own slot, null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give either shards or target_bytes, as a positive number.")
    if not dimensions:
        raise ValueError("Give at least one dimension.")
    text_bytes = coalesce(docs[text_col], lit("")).cast("binary")

    def build_assignments() -> DataFrame:
        rows, metrics = stage_with_metrics(
            docs.select(
                docs[id_col].cast("long").alias("doc_id"),
                (octet_length(text_bytes).cast("long") + ID_BYTES).alias("size"),
                crc32(text_bytes).alias("text_crc32"),
                xxhash64(text_bytes).alias("point"),
                array(
                    *(_coordinate(docs, dimension) for dimension in dimensions)
                ).alias("place"),
            ),
            total=coalesce(F.sum("size"), lit(1)),
            largest=coalesce(F.max("size"), lit(0)),
        )
        num_shards = shards or -(-metrics["total"] // target_bytes)
        if num_shards > MAX_SHARDS:
            raise ValueError(
                f"{num_shards:,} shards are more than the {MAX_SHARDS:,} supported."
            )
        shard_bytes = metrics["total"] / num_shards
        rows = _split_large_groups(
            rows, max(metrics["largest"], MAX_GROUP_FRACTION * shard_bytes)
        )
        points = _build_partition_tree(
            _aggregate_points(rows), len(dimensions), num_shards, shard_bytes
        )
        shard_lookup = points.selectExpr("point", "first AS shard")
        joined_df = salted_join(
            rows.drop("place"), shard_lookup, ["point"], "doc_id", sizes=points
        )
        return _with_slots(joined_df).select(
            "doc_id", "size", "text_crc32", "shard", "slot"
        )

    return stage_result(docs.sparkSession, build_assignments)


def write_shards(
    docs: DataFrame, places: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write ``docs`` as ``document`` structs to Parquet, partitioned by shard and sorted by slot.

    Rows that share an id all use that id's lowest ``(shard, slot)`` assignment in ``places``.
    """
    assignments = places.groupBy("doc_id").agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    nested_df = docs.select(docs[id_col].alias("id"), struct("*").alias("document"))
    joined_df = nested_df.join(assignments, expr("id <=> doc_id")).select(
        "place.*", "document"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = docs[dimension] if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return xxhash64(value).cast("double")
    return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _split_large_groups(rows: DataFrame, max_bytes: float) -> DataFrame:
    """Split groups of duplicate texts larger than ``max_bytes`` into one point per document id."""
    group_sizes = rows.groupBy("point").agg(F.sum("size").alias("bytes"))
    large_groups = prepare_key_filter(group_sizes.filter(col("bytes") > max_bytes))
    salted_point = expr("if(bytes IS NULL, point, xxhash64(point, doc_id))")
    return (
        rows.join(large_groups, "point", "left")
        .withColumn("point", salted_point)
        .drop("bytes")
    )


def _aggregate_points(rows: DataFrame) -> DataFrame:
    return rows.groupBy("point").agg(
        F.min("place").alias("place"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("count"),
    )


def _build_partition_tree(
    points: DataFrame, num_axes: int, num_shards: int, shard_bytes: float
) -> DataFrame:
    """Bisect each point's shard range ``[first, end)`` until it contains a single shard."""
    root_df = points.withColumns({"first": lit(0), "end": lit(num_shards)})
    points, metrics = stage_with_metrics(
        root_df, count=F.count("*"), extents=array(*_half_extents(num_axes))
    )
    scales = [extent or 1.0 for extent in metrics["extents"]]
    for _ in range((num_shards - 1).bit_length()):
        widths = array(
            *(nvl(e / s, lit(0.0)) for e, s in zip(_half_extents(num_axes), scales))
        )
        split_axis = array_position(widths, array_max(widths)).cast("int").alias("axis")
        nodes = _broadcast_node_stats(points.groupBy("first").agg(split_axis))
        projected_df = points.join(nodes, "first").withColumn(
            "along", expr("element_at(place, axis)")
        )
        cumulative_df = _with_prefix_sum(
            projected_df, "bytes", ["first", "along", "point"], metrics["count"]
        )
        midpoint = "int((first + end + 1) div 2)"
        # Split offsets are measured from the start of the corpus, so errors do not accumulate.
        in_right_child = (
            f"{midpoint} < end AND before + bytes / 2 >= {midpoint} * {shard_bytes}D"
        )
        points = cumulative_df.selectExpr(
            "point",
            "place",
            "bytes",
            "count",
            f"if({in_right_child}, {midpoint}, first) AS first",
            f"if({in_right_child}, end, {midpoint}) AS end",
        )
    return points


def _broadcast_node_stats(stats_df: DataFrame) -> DataFrame:
    """Collect the per-node statistics once and return them as a broadcast DataFrame."""
    return broadcast(
        create_literal_df(stats_df.sparkSession, stats_df.collect(), stats_df.schema)
    )


def _half_extents(num_axes: int) -> list[Column]:
    """Return half the coordinate range along each axis. Halving first avoids overflow."""
    return [
        expr(f"max(place[{axis}]) / 2 - min(place[{axis}]) / 2")
        for axis in range(num_axes)
    ]


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows in id order, without shuffling a whole shard to a single task."""
    weighted_df = rows.withColumns(
        {"row": monotonically_increasing_id(), "one": expr("1L")}
    )
    weighted_df, metrics = stage_with_metrics(weighted_df, count=F.count("*"))
    cumulative_df = _with_prefix_sum(
        weighted_df, "one", ["shard", "doc_id", "point", "row"], metrics["count"]
    )
    shard_offsets = _broadcast_node_stats(
        cumulative_df.groupBy("shard").agg(F.min("before").alias("start"))
    )
    return cumulative_df.join(shard_offsets, "shard").withColumn(
        "slot", expr("before - start")
    )


def _with_prefix_sum(
    rows: DataFrame, weight_col: str, order_cols: Sequence[str], count: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col``. Collects only partition totals."""

    def add_local_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            weights = batch[weight_col].to_numpy()
            yield batch.append_column("before", total + np.cumsum(weights) - weights)
            total += weights.sum()

    num_partitions = task_count(rows.sparkSession, count, POINTS_PER_TASK)
    sorted_df = rows.repartitionByRange(
        num_partitions, *order_cols
    ).sortWithinPartitions(*order_cols)
    sorted_df = sorted_df.withColumn("range", spark_partition_id())
    local_sums_df = stage(
        sorted_df.mapInArrow(
            add_local_prefix_sum, sorted_df.schema.toNullable().add("before", "long")
        )
    )
    totals = sorted(local_sums_df.groupBy("range").sum(weight_col).collect())
    offsets = np.cumsum([0, *(total for _, total in totals)]).tolist()
    offset_rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    offsets_df = create_literal_df(
        rows.sparkSession, offset_rows, StructType.fromDDL("range int, carry long")
    )
    return local_sums_df.join(broadcast(offsets_df), "range").withColumn(
        "before", expr("before + carry")
    )
