"""Blockwise matrix products over the sparse ``terms`` vectors of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from listinglake.operators.grouping import get_top_k_per_key
from listinglake.schemas import DOUBLE, LONG, STRING, struct
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

DOCUMENTS_PER_BLOCK = 1_024
HIT_SCHEMA = struct(query=LONG, ref_no=STRING, score=DOUBLE)


class DenseBlock(NamedTuple):
    """A block of documents as a dense ``matrix``, one column per vocabulary index in ``used``."""

    rows: pa.RecordBatch
    used: np.ndarray
    matrix: np.ndarray


def entries(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten an Arrow array of sparse vectors into row, term and weight arrays (COO format)."""
    term, weight = (field.to_numpy() for field in vectors.flatten().flatten())
    return np.repeat(np.arange(len(vectors)), vectors.value_lengths()), term, weight


def iter_dense_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[DenseBlock]:
    """Split batches of documents into dense blocks over the sorted terms of ``vocabulary``."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_PER_BLOCK):
            rows = batch.slice(start, DOCUMENTS_PER_BLOCK)
            row, term, weight = entries(rows["terms"])
            in_vocabulary = np.isin(term, vocabulary)
            block_terms, column = np.unique(term[in_vocabulary], return_inverse=True)
            matrix = np.zeros((rows.num_rows, len(block_terms)))
            matrix[row[in_vocabulary], column] = weight[in_vocabulary]
            yield DenseBlock(rows, np.searchsorted(vocabulary, block_terms), matrix)


def find_top_k_documents(
    vectors: DataFrame,
    vocabulary: np.ndarray,
    queries: Any,
    score_fn: Callable[[Any, DenseBlock], np.ndarray],
    k: int,
) -> DataFrame:
    """Find the exact top ``k`` documents for a bounded set of ``queries`` in one pass.

    ``score_fn(queries, block)`` returns one row per query and one column per document. The result
    has ``query`` (its row index), ``ref_no``, ``score`` and ``pos``, for positive scores only.
    """
    query_broadcast = vectors.sparkSession.sparkContext.broadcast((vocabulary, queries))

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms, local_queries = query_broadcast.value
        top_scores = top_refs = None
        for block in iter_dense_blocks(batches, terms):
            scores = np.round(score_fn(local_queries, block), 6)
            refs = np.broadcast_to(block.rows["ref_no"].to_numpy(False), scores.shape)
            if top_scores is not None:
                scores = np.hstack([top_scores, scores])
                refs = np.hstack([top_refs, refs])
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top_scores = np.take_along_axis(scores, top_idx, 1)
            top_refs = np.take_along_axis(refs, top_idx, 1)
        if top_scores is not None:
            positive_idx = np.nonzero(top_scores > 0)
            columns = [
                positive_idx[0],
                pa.array(top_refs[positive_idx], pa.string()),
                top_scores[positive_idx],
            ]
            yield pa.record_batch(columns, HIT_SCHEMA.names)

    # Presort by ref_no so that the stable sort breaks ties in favor of the smallest.
    hits = vectors.sortWithinPartitions("ref_no").mapInArrow(
        find_partition_top_k, HIT_SCHEMA
    )
    return get_top_k_per_key(hits, ["query"], [desc("score"), "ref_no"], k)
