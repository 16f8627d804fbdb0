"""Near-duplicate embedding detection using sorted projection passes.

Each pass range-partitions and sorts the distinct vectors by key (see ``projection``), so tasks stay
balanced even in dense regions. Each task slides a window over its partition and emits its first and
last rows, which are used for the windows that span partition boundaries. The verified pairs (edges)
from all passes are unioned, counted and grouped into connected components.

A window finds only some of the edges in a large group. Vectors with many edges in a window therefore
form a dense cluster with their neighbors, whose edges are counted exactly (see ``vector_crowds``).

A window can also miss a vector's neighbors among many similar vectors below the threshold. Vectors
are therefore bucketed by key prefix, and oversized buckets are compared exhaustively (see
``vector_buckets``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    posexplode,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from listinglake.llm.projection import KEY_BITS, SortedProjections
from listinglake.llm.vector_buckets import find_oversized_buckets, tiles
from listinglake.llm.vector_crowds import crowd_links
from listinglake.operators.components import connected_components
from listinglake.operators.joins import prepare_key_filter, salted_join
from listinglake.session import register_module_by_value, task_count
from listinglake.sources.storage import stage, stage_with_metrics, stage_result

register_module_by_value(__name__)

PAIR_COLUMNS = ["vec_id", "other_id"]
# Passes are batched into one sort, which holds a copy of the vectors per pass.
PASSES_PER_SORT = 8
# Approximate minimum windows per task, so that no window spans more than one partition boundary.
WINDOWS_PER_TASK = 64


def find_embedding_duplicates(
    embeddings: DataFrame,
    search: SortedProjections = SortedProjections(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per row; a component's smallest id is kept.

    ``n_links`` counts the other rows found with a cosine similarity at or above the threshold.
    Identical vectors, including duplicate rows, match each other. Rows with a null id and vectors
    that are null, empty, zero or contain a null or non-finite value match nothing. Vectors of
    different lengths never match. If different vectors share an id, the matches of each count
    toward that id. Other columns are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    vectors_df = embeddings.select(
        embeddings[id_col].cast("long"), embeddings[vector_col]
    )
    vectors_df = vectors_df.toDF("vec_id", "vector")
    max_abs = "greatest(abs(array_max(vector)), abs(array_min(vector)))"
    is_valid = expr(f"""nvl(
        vec_id IS NOT NULL AND size(array_compact(vector)) = size(vector)
        AND {max_abs} > 0 AND {max_abs} < double('inf'), false)""")

    def build_decisions() -> DataFrame:
        digest = expr("struct(xxhash64(vector), xxhash64(1, reverse(vector)))")
        valid_df = vectors_df.where(is_valid).withColumn("digest", digest)
        groups = valid_df.groupBy("digest", "vector")
        distinct, metrics = stage_with_metrics(
            groups.agg(F.min("vec_id").alias("vec_id"), count("*").alias("count")),
            size=count("*"),
        )
        edges, dense_clusters = _find_edges_and_dense_clusters(
            distinct, metrics["size"], search
        )
        components = connected_components(edges.select(*PAIR_COLUMNS)).toDF(
            "vec_id", "component"
        )
        neighbor_counts = _count_linked_rows(
            distinct, edges, dense_clusters, search.threshold
        )
        with_counts_df = distinct.join(neighbor_counts, "vec_id", "left")
        labels_df = with_counts_df.join(components, "vec_id", "left").selectExpr(
            "digest",
            "nvl(rows, 0) + count - 1 AS n_links",
            "nvl(component, vec_id) AS label",
        )
        digests_df = valid_df.select("vec_id", "digest")
        joined_df = salted_join(
            digests_df, labels_df, ["digest"], "vec_id", sizes=distinct
        )
        invalid_df = vectors_df.where(~is_valid).selectExpr(
            "vec_id", "0L n_links", "vec_id label"
        )
        return invalid_df.unionByName(joined_df.drop("digest")).selectExpr(
            "vec_id", "n_links", "label AS component_id", "label <=> vec_id AS kept"
        )

    return stage_result(spark, build_decisions)


def _find_edges_and_dense_clusters(
    distinct: DataFrame, size: int, search: SortedProjections
) -> tuple[DataFrame, DataFrame]:
    """Return edges from all windows and oversized buckets, and ``(vec_id, crowd)`` cluster labels."""
    edges_per_sort = [
        stage_result(
            distinct.sparkSession,
            partial(_find_edges, distinct, size, search, pass_batch),
        )
        for pass_batch in _batch_passes(search.passes(size), PASSES_PER_SORT)
    ]
    window_edges = reduce(DataFrame.union, edges_per_sort)
    dense_clusters = _find_dense_clusters(window_edges)
    vectors_df = stage(
        distinct.select("vec_id", "vector").join(dense_clusters, "vec_id", "left")
    )
    bucket_edges = _find_oversized_bucket_edges(vectors_df, size, search)
    edges = stage(reduce(DataFrame.union, bucket_edges, window_edges).distinct())
    if any(not df.where("crowded").isEmpty() for df in bucket_edges):
        dense_clusters = _find_dense_clusters(edges)
    return edges, dense_clusters


def _batch_passes(passes: int, batch_size: int) -> list[range]:
    return [
        range(start, min(start + batch_size, passes))
        for start in range(0, passes, batch_size)
    ]


def _find_dense_clusters(links: DataFrame) -> DataFrame:
    return stage(
        connected_components(links.where("crowded").select(*PAIR_COLUMNS)).toDF(
            "vec_id", "crowd"
        )
    )


def _count_linked_rows(
    distinct: DataFrame, links: DataFrame, dense_clusters: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(vec_id, rows)``: matching rows per distinct vector, excluding its exact duplicates."""
    pairs = links.where("NOT crowded").select(*PAIR_COLUMNS)
    neighbors = distinct.select("vec_id", "count").join(
        dense_clusters, "vec_id", "left"
    )
    partial_counts = (
        pairs.union(pairs.select(*reversed(PAIR_COLUMNS)))
        .join(neighbors.toDF("other_id", "rows", "other_crowd"), "other_id")
        .join(dense_clusters, "vec_id", "left")
        .where("nvl(crowd <> other_crowd, true)")
        .select("vec_id", "rows")
    )
    if not dense_clusters.isEmpty():
        partial_counts = partial_counts.union(
            crowd_links(stage(distinct.join(dense_clusters, "vec_id")), threshold)
        )
    return partial_counts.groupBy("vec_id").agg(F.sum("rows").alias("rows"))


def _with_sort_keys(
    rows: DataFrame, search: SortedProjections, passes: range
) -> DataFrame:
    """Explode ``rows`` by pass, adding a sort ``key`` and a ``run`` id per pass and vector length."""

    @arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(passes)
        return pa.ListArray.from_arrays(
            offsets, search.keys(vectors, passes).reshape(-1)
        )

    keyed_df = rows.select("*", posexplode(compute_keys("vector")).alias("pass", "key"))
    run_expr = f"shiftleft(bigint(pass + {passes.start}), 32) + size(vector)"
    return keyed_df.withColumn("run", expr(run_expr))


def _find_oversized_bucket_edges(
    vectors_df: DataFrame, size: int, search: SortedProjections
) -> list[DataFrame]:
    """Return DataFrames with the ``_find_edges`` schema for prefix buckets larger than one window."""
    passes = search.passes(size)
    prefix = shiftright("key", KEY_BITS - search.prefix_bits(size))

    def with_prefix(pass_batch: range) -> DataFrame:
        return _with_sort_keys(vectors_df, search, pass_batch).withColumn(
            "prefix", prefix
        )

    oversized_df = find_oversized_buckets(with_prefix(range(passes)), search.window)
    oversized_df, metrics = stage_with_metrics(oversized_df, copies=F.sum("copies"))
    if not metrics["copies"]:
        return []
    buckets = prepare_key_filter(oversized_df.drop("copies"))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, is_dense in search.tile_links(batches):
            ids, other_ids = np.sort(pairs, axis=0)
            yield pa.record_batch(
                [ids, other_ids, np.full(len(ids), is_dense)],
                [*PAIR_COLUMNS, "crowded"],
            )

    def find_bucket_edges(pass_batch: range) -> DataFrame:
        schema = "vec_id long, other_id long, crowded boolean"
        return tiles(with_prefix(pass_batch), buckets).mapInArrow(compare_tiles, schema)

    # Tiling replicates vectors, so batch fewer passes per sort as the data gets denser.
    batch_size = max(
        1, int(PASSES_PER_SORT * min(1, size * passes / metrics["copies"]))
    )
    spark = vectors_df.sparkSession
    return [
        stage_result(spark, partial(find_bucket_edges, pass_batch))
        for pass_batch in _batch_passes(passes, batch_size)
    ]


def _find_edges(
    distinct: DataFrame, size: int, search: SortedProjections, passes: range
) -> DataFrame:
    """Return ``(vec_id, other_id, crowded)``: verified pairs and dense cluster edges for ``passes``."""
    keyed_df = _with_sort_keys(distinct, search, passes).select(
        "run", "key", "vec_id", "vector"
    )
    sort_cols = ["run", "key", "vec_id"]
    schema = keyed_df.schema.toNullable()
    schema.add("seam", "long").add("other_id", "long").add("crowded", "boolean")
    arrow_schema = to_arrow_schema(schema)

    def build_batch(length: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        values = [
            columns.get(field.name, pa.nulls(length, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(values, schema=arrow_schema)

    def scan_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, is_dense in search.links(batches):
            ids, other_ids = np.sort(pairs, axis=0)
            yield build_batch(
                len(ids),
                vec_id=ids,
                other_id=other_ids,
                crowded=np.full(len(ids), is_dense),
            )

    def scan_and_emit_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundary_rows = _BoundaryRows(search.window)
        yield from scan_windows(map(boundary_rows.note, batches))
        for boundary_id, boundary_batches in enumerate(
            [boundary_rows.first, boundary_rows.last], TaskContext.get().partitionId()
        ):
            for batch in boundary_batches:
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                yield build_batch(
                    len(batch), seam=np.full(len(batch), boundary_id), **columns
                )

    n_partitions = task_count(
        distinct.sparkSession, size * len(passes), WINDOWS_PER_TASK * search.window
    )
    sorted_df = keyed_df.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    scanned_df = stage(sorted_df.mapInArrow(scan_and_emit_boundaries, schema))
    boundary_df = scanned_df.where("seam IS NOT NULL").withColumn(
        "run", xxhash64("seam", "run")
    )
    boundary_edges = (
        boundary_df.repartition("run")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(scan_windows, schema)
    )
    return (
        scanned_df.where("seam IS NULL")
        .union(boundary_edges)
        .select(*PAIR_COLUMNS, "crowded")
        .distinct()
    )


class _BoundaryRows:
    """Tracks the first and last ``rows`` rows of a stream of record batches."""

    def __init__(self, rows: int) -> None:
        self.rows = rows
        self.first: list[pa.RecordBatch] = []
        self.last: list[pa.RecordBatch] = []

    def note(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        self.first = pa.Table.from_batches([*self.first, batch])[
            : self.rows
        ].to_batches()
        self.last = pa.Table.from_batches([*self.last, batch])[
            -self.rows :
        ].to_batches()
        return batch
