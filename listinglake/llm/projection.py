"""Task-local vector similarity search using sorted random projections (Charikar, STOC 2002).

In each pass, a vector's key is the concatenated sign bits of its dot products with random
directions. Two vectors at angle a agree on each bit with probability 1 - a / pi, so similar
vectors tend to share a long key prefix and sort close together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listinglake.operators.components import min_reachable_nodes
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

KEY_BITS = 64
ROWS_PER_BLOCK = 256
# A vector that matches more than this fraction of a window may have many more matches outside it.
DENSE_CLUSTER_FRACTION = 1 / 16


@dataclass(frozen=True)
class SortedProjections:
    """Settings for finding vector pairs with a cosine similarity of at least ``threshold``.

    Each pass compares a vector with the ``window`` vectors before and after it, and with all that
    share its key prefix. The number of passes keeps the false negative rate for a pair exactly at
    the threshold within ``miss_probability``, regardless of how the other vectors are distributed.
    """

    threshold: float = 0.9
    window: int = 256
    miss_probability: float = 1e-3
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.window >= 1
        ):
            raise ValueError(
                "The threshold and miss probability must lie between 0 and 1."
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the prefix length giving at most ``window`` uniformly spread vectors per bucket."""
        return max(1, math.ceil(math.log2(max(1, n_vectors) / self.window)))

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed. A pair is found if it shares a prefix in any pass."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))

    def keys(self, vectors: pa.Array, passes: range) -> np.ndarray:
        """Return a matrix of 64-bit keys with one row per vector and one column per pass."""
        keys = np.zeros((len(vectors), len(passes)), np.int64)
        for indices, unit_vecs in group_by_dimension(vectors):
            for column, pass_id in enumerate(passes):
                rng = np.random.default_rng([self.seed, pass_id])
                signs = (
                    unit_vecs @ rng.standard_normal((unit_vecs.shape[1], KEY_BITS)) > 0
                )
                keys[indices, column] = np.packbits(signs, axis=1).view(">i8")[:, 0]
        return keys

    def links(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Find similar pairs in sorted ``(run, vec_id, vector)`` rows with a sliding window per run.

        Yields a 2 x n array of edges between ids and a flag marking dense clusters. Verified pairs
        of high-degree vectors are merged into components immediately, so a dense cluster yields one
        edge per vector instead of one per pair.
        """
        current_run = None
        for block in _iter_blocks(batches):
            new_ids = block["vec_id"].to_numpy()
            new_unit_vecs = normalize_vectors(block["vector"])
            if block["run"][0] != current_run:
                current_run = block["run"][0]
                ids = new_ids[:0]
                unit_vecs = new_unit_vecs[:0]
            ids = np.concatenate([ids[-self.window :], new_ids])
            unit_vecs = np.concatenate([unit_vecs[-self.window :], new_unit_vecs])
            right_idx, left_idx = np.nonzero(
                new_unit_vecs @ unit_vecs.T >= self.threshold
            )
            right_idx += len(ids) - len(new_ids)
            in_window = (left_idx < right_idx) & (right_idx - left_idx <= self.window)
            yield from self._united(ids, np.stack([right_idx, left_idx])[:, in_window])

    def tile_links(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Like ``links``, but compare all pairs within each tile from ``vector_buckets``."""
        for _, blocks in groupby(_iter_blocks(batches), lambda block: block["run"][0]):
            tile = pa.Table.from_batches(blocks)
            ids = tile["vec_id"].to_numpy()
            unit_vecs = normalize_vectors(tile["vector"].combine_chunks())
            right_start, left_end = np.searchsorted(tile["side"].to_numpy(), [0, 1])
            for offset in range(right_start, len(ids), ROWS_PER_BLOCK):
                left = unit_vecs[: min(offset + ROWS_PER_BLOCK, left_end)]
                right = unit_vecs[offset:][:ROWS_PER_BLOCK]
                right_idx, left_idx = np.nonzero(right @ left.T >= self.threshold)
                right_idx += offset
                yield from self._united(
                    ids, np.stack([right_idx, left_idx])[:, left_idx < right_idx]
                )

    def _united(
        self, ids: np.ndarray, pairs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, bool]]:
        if not pairs.size:
            return
        is_dense = (
            np.bincount(pairs.ravel())[pairs] > DENSE_CLUSTER_FRACTION * self.window
        ).any(axis=0)
        roots = min_reachable_nodes(pairs[:, is_dense], len(ids))
        members = np.flatnonzero(roots != np.arange(len(ids)))
        yield ids[pairs[:, ~is_dense]], False
        yield ids[np.stack([members, roots[members]])], True


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision. Zero vectors are unchanged."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_vectors(vectors.take(indices))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_boundaries = np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1
        for start, end in pairwise([0, *run_boundaries, len(batch)]):
            for offset in range(start, end, ROWS_PER_BLOCK):
                yield batch.slice(offset, min(ROWS_PER_BLOCK, end - offset))
