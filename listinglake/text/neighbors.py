"""Approximate nearest neighbor search over listing text, without an all-pairs comparison.

The documents are sorted several times, each time by a different weighted MinHash of their terms
(an LSH forest; Bawa, Condie and Ganesan 2005), so those sharing high-weight terms become adjacent.
Exact cosine similarities are then computed within blocks of consecutive documents. Block size is
bounded, so the work is linear and boilerplate shared by millions of listings causes no task skew.

Neighbors that never share a block are missed. The quality loss is measured against an exact search
on a random sample of documents, and more orderings are added until the loss is small. When quality
plateaus, the block size grows. Failing to reach the required quality raises an error.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when, xxhash64

from listinglake.operators.grouping import get_top_k_per_key
from listinglake.schemas import DOUBLE, STRING, struct
from listinglake.session import register_module_by_value
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import checkpoint, checkpoint_with_metrics
from listinglake.sources.tables import read_table
from listinglake.text.documents import documents, compute_tf_idf
from listinglake.text.vectors import (
    DenseBlock,
    find_top_k_documents,
    iter_dense_blocks,
    entries,
)

log = logging.getLogger(__name__)
register_module_by_value(__name__)

ORDERINGS_PER_PASS = 4
SORT_TERMS = 4
BLOCK_SIZE, LARGEST_BLOCK = 768, 3_072
# Maximum terms per dense matrix, which bounds its size regardless of text length.
TERMS_PER_CHUNK = 4_096
EVAL_SAMPLE_SIZE = 400
# Fractions of the sample's exact similarity total: the target, the minimum gain that justifies
# another pass, and the required minimum (90% plus a margin for sampling error).
TARGET_QUALITY = 0.97
LEAST_GAIN = 0.001
REQUIRED_QUALITY = 0.93
NEIGHBOR_SCHEMA = struct(ref_no=STRING, neighbor_ref_no=STRING, similarity=DOUBLE)


def find_nearest_neighbors(
    vectors: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find up to ``k`` neighbors per materialized unit vector, ranked by exact cosine above 0."""
    sample_refs, baseline = _compute_exact_baseline(vectors, k)
    sample_similarity = F.sum(when(col("ref_no").isin(sample_refs), col("similarity")))
    neighbors = create_literal_df(vectors.sparkSession, [], NEIGHBOR_SCHEMA)
    quality = 0.0
    for first_ordering in count(0, ORDERINGS_PER_PASS):
        candidates = _find_neighbors_within_blocks(
            _sort_for_blocking(vectors, first_ordering), k, block_size
        )
        # Each document has at most k candidates per ordering, so this shuffle is not skewed.
        pairs = candidates.union(neighbors.select(NEIGHBOR_SCHEMA.names)).repartition(
            "ref_no"
        )
        distinct = (
            pairs.groupBy("ref_no", "neighbor_ref_no")
            .max()
            .toDF(*NEIGHBOR_SCHEMA.names)
        )
        ranked = get_top_k_per_key(
            distinct, ["ref_no"], [desc("similarity"), "neighbor_ref_no"], k
        )
        neighbors, metrics = checkpoint_with_metrics(ranked, reached=sample_similarity)

        prev_quality = quality
        quality = (metrics["reached"] or 0) / baseline if baseline else 1.0
        has_stalled = quality - prev_quality < LEAST_GAIN
        if quality >= (REQUIRED_QUALITY if has_stalled else TARGET_QUALITY):
            log.info("Neighbours reach %.1f%% of the best similarity.", 100 * quality)
            return neighbors.select("ref_no", "pos", "neighbor_ref_no", "similarity")
        if quality <= prev_quality and block_size >= LARGEST_BLOCK:
            raise RuntimeError(
                f"Neighbours reach only {quality:.1%} of the best similarity."
            )
        if has_stalled:
            block_size = min(2 * block_size, LARGEST_BLOCK)


def _compute_exact_baseline(vectors: DataFrame, k: int) -> tuple[list[str], float]:
    """Return a random sample of document IDs and the sum of their exact top-``k`` cosines."""
    sample = (
        vectors.orderBy(xxhash64("ref_no"))
        .limit(EVAL_SAMPLE_SIZE)
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        return [], 0.0
    terms = np.unique(entries(sample["terms"].chunk(0))[1])
    [query_block] = iter_dense_blocks(sample.to_batches(), terms)
    # Skip the top hit, which is the document itself or an equally similar duplicate.
    neighbors = find_top_k_documents(
        vectors, terms, query_block.matrix, _compute_sample_cosines, k + 1
    ).filter("pos > 1")
    return sample["ref_no"].to_pylist(), neighbors.agg(F.sum("score")).first()[0] or 0.0


def _compute_sample_cosines(panel: np.ndarray, block: DenseBlock) -> np.ndarray:
    return panel[:, block.used] @ block.matrix.T


def _sort_for_blocking(vectors: DataFrame, first_ordering: int) -> DataFrame:
    # Exponential sort keys: a term sorts first with probability equal to its squared weight.
    uniform = "(shiftrightunsigned(xxhash64(t.term, ordering), 11) + 1) / pow(2, 53)"
    exponential_key = f"-ln({uniform}) / t.weight / t.weight"
    ranked_terms = (
        f"sort_array(transform(terms, t -> struct({exponential_key}, t.term)))"
    )
    orderings = f"sequence({first_ordering}, {first_ordering + ORDERINGS_PER_PASS - 1})"
    keyed = vectors.selectExpr("*", f"explode({orderings}) AS ordering").withColumn(
        "winners", expr(f"slice({ranked_terms}.term, 1, {SORT_TERMS})")
    )
    sort_cols = ["ordering", "winners", "ref_no"]
    return checkpoint(keyed).orderBy(sort_cols).select("ref_no", "terms")


def _find_neighbors_within_blocks(
    sorted_vectors: DataFrame, k: int, block_size: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for indices in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / block_size)
            ):
                yield _find_top_k_in_block(batch.take(indices), k)

    return sorted_vectors.mapInArrow(search_partition, NEIGHBOR_SCHEMA)


def _find_top_k_in_block(block: pa.RecordBatch, k: int) -> pa.RecordBatch:
    # Deduplicate first: a block that spans two orderings may contain a document twice.
    _, unique_idx = np.unique(
        block["ref_no"].dictionary_encode().indices, return_index=True
    )
    refs = block["ref_no"].take(unique_idx)
    cosines = _compute_pairwise_cosines(block["terms"].take(unique_idx))
    num_neighbors = min(k, len(refs))
    neighbor_idx = np.argpartition(cosines, -num_neighbors, axis=1)[
        :, -num_neighbors:
    ].ravel()
    query_idx = np.repeat(np.arange(len(refs)), num_neighbors)
    scores = np.minimum(cosines[query_idx, neighbor_idx], 1.0)
    pairs = pa.record_batch(
        [refs.take(query_idx), refs.take(neighbor_idx), scores], NEIGHBOR_SCHEMA.names
    )
    return pairs.filter(scores > 0)


def _compute_pairwise_cosines(vectors: pa.ListArray) -> np.ndarray:
    """Compute pairwise dot products over terms in two or more vectors, zeroing the diagonal."""
    row, term, weight = entries(vectors)
    _, term_idx, term_counts = np.unique(term, return_inverse=True, return_counts=True)
    column = np.where(term_counts > 1, np.cumsum(term_counts > 1) - 1, -1)[term_idx]
    products = np.zeros((len(vectors), len(vectors)))
    for start in range(0, column.max() + 1, TERMS_PER_CHUNK):
        in_chunk = (column >= start) & (column < start + TERMS_PER_CHUNK)
        matrix = np.zeros((len(vectors), column[in_chunk].max() - start + 1))
        matrix[row[in_chunk], column[in_chunk] - start] = weight[in_chunk]
        products += matrix @ matrix.T
    np.fill_diagonal(products, 0)
    return products


def similar_description_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five nearest neighbors by text similarity."""
    corpus = compute_tf_idf(documents(read_table(spark, data_dir, "silver_parts")))
    return find_nearest_neighbors(corpus.vectors)
