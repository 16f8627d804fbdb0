"""Compact bitmap sketches for pruning dissimilar pairs of sets before they are shuffled.

Hashed elements are assigned to 256 bins by their top bits. The *parity* sketch marks the bins with
an odd element count. Each bit in which two such sketches differ implies an element that only one
set has, so this filter has no false negatives (Sandes et al., Information Systems 2020).

Large sets may differ in more elements than there are bits, so they also get a *least* sketch, a
1-bit MinHash: the lowest bit of each bin's smallest element. Two sets with similarity J differ in
such a bit with probability at most (1 - J) / 2, regardless of their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from listinglake.session import register_module_by_value

register_module_by_value(__name__)

BITS, WORDS = 256, range(4)
SKETCH_COLUMNS = [f"{kind}_{word}" for kind in ("parity", "least") for word in WORDS]
# Maximum probability of pruning a pair of large sets that is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-12
PAIRS_PER_BATCH = 100_000


def sketches(sets: DataFrame, key: str, elements_col: str) -> DataFrame:
    """Return ``key`` and ``SKETCH_COLUMNS``. ``elements_col`` is a sorted array of distinct hashes."""

    def build_parity_sql(hashes_col: str, word: int) -> str:
        flipped = "bits ^ shiftleft(1L, int(shiftright(h, 56)) & 63)"
        merge_expr = f"if(shiftrightunsigned(h, 62) = {word}, {flipped}, bits)"
        return f"aggregate({hashes_col}, 0L, (bits, h) -> {merge_expr})"

    is_first_in_bin = (
        f"i = 0 OR shiftright(get({elements_col}, i - 1), 56) <> shiftright(h, 56)"
    )
    odd_bin_minima = (
        f"filter({elements_col}, (h, i) -> (h & 1) = 1 AND ({is_first_in_bin}))"
    )
    with_minima = sets.withColumn(
        "_least", expr(f"if(size({elements_col}) > {BITS}, {odd_bin_minima}, NULL)")
    )
    return with_minima.selectExpr(
        key,
        *(f"{build_parity_sql(elements_col, word)} AS parity_{word}" for word in WORDS),
        *(f"{build_parity_sql('_least', word)} AS least_{word}" for word in WORDS),
    )


def passes_sketch_filter(threshold: float) -> Column:
    """Return a predicate for whether two sets' sketches allow a Jaccard similarity of ``threshold``.

    Requires ``size``, the ``SKETCH_COLUMNS``, and the same columns prefixed with ``other_``.
    """

    def build_hamming_sql(kind: str) -> str:
        return " + ".join(
            f"bit_count({kind}_{word} ^ other_{kind}_{word})" for word in WORDS
        )

    return expr(
        f"{build_hamming_sql('parity')} <= {_max_difference_ratio(threshold)}D * (size + other_size) "
        f"AND coalesce({build_hamming_sql('least')}, 0) <= {_max_differing_bits((1 - threshold) / 2)}"
    )


def filter_with_earlier_candidate(
    prefixes: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Keep the rows that may match another row with the same element and a smaller ``key``.

    ``prefixes`` is the output of ``build_prefix_index`` with sketch columns added. This applies the
    checks of ``passes_sketch_filter`` and ``passes_positional_filter`` in a single shuffle, many
    times faster than a join. All rows of one element must fit in a task.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_bucket(batches):
            yield from table.filter(
                _has_earlier_candidate(table, threshold)
            ).to_batches()

    buckets = prefixes.repartition("element").sortWithinPartitions("element", key)
    return buckets.mapInArrow(filter_partition, prefixes.schema)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``element`` so that each element's rows are in a single table."""
    buffer = []
    for batch in filter(len, batches):
        elements = batch["element"].to_numpy()
        last_bucket_start = int(np.searchsorted(elements, elements[-1]))
        if last_bucket_start:
            yield pa.Table.from_batches([*buffer, batch[:last_bucket_start]])
            buffer = []
        buffer.append(batch[last_bucket_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _has_earlier_candidate(table: pa.Table, threshold: float) -> np.ndarray:
    element, size, suffix_len = (
        table[name].to_numpy() for name in ("element", "size", "rest")
    )
    words = np.stack(
        [table[name].fill_null(0).to_numpy() for name in SKETCH_COLUMNS], 1
    ).view(np.uint64)
    parity, minhash = np.hsplit(words, 2)
    max_diff_ratio = _max_difference_ratio(threshold)
    max_minhash_distance = _max_differing_bits((1 - threshold) / 2)
    # XOR-folding the parity into one word prunes most pairs, even with the largest match's bound.
    folded_parity = np.bitwise_xor.reduce(parity, 1)
    max_folded_distance = np.minimum(
        max_diff_ratio * (size + size / threshold), 64
    ).astype(np.uint8)
    # A pair can only match if this element is in the shorter indexing prefix of at least one set.
    in_index_prefix = size - suffix_len <= max_diff_ratio * size
    has_candidate = np.zeros(len(table), bool)

    def mark_matches(probes: np.ndarray, candidates: np.ndarray) -> None:
        while len(candidates) and len(
            probes := probes[(probes > candidates[0]) & ~has_candidate[probes]]
        ):
            chunk_size = PAIRS_PER_BATCH // len(probes) + 1
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            distances = np.bitwise_count(
                folded_parity[probes, None] ^ folded_parity[chunk]
            )
            a, b = np.divmod(
                np.flatnonzero(distances <= max_folded_distance[probes, None]),
                len(chunk),
            )
            a, b = probes[a], chunk[b]
            total_size = size[a] + size[b]
            passes_positional = (b < a) & (
                total_size - 2 * np.minimum(suffix_len[a], suffix_len[b])
                <= max_diff_ratio * total_size
            )
            if passes_positional.any():
                a = a[passes_positional]
                b = b[passes_positional]
                total_size = total_size[passes_positional]
                passes_sketch = (
                    np.bitwise_count(parity[a] ^ parity[b]).sum(1)
                    <= max_diff_ratio * total_size
                )
                is_small = np.minimum(size[a], size[b]) <= BITS
                passes_sketch &= is_small | (
                    np.bitwise_count(minhash[a] ^ minhash[b]).sum(1)
                    <= max_minhash_distance
                )
                has_candidate[a[passes_sketch]] = True

    for start, end in pairwise(
        [0, *np.flatnonzero(element[1:] != element[:-1]) + 1, len(table)]
    ):
        if end - start > 1:
            bucket = np.arange(start, end)
            prefix_mask = in_index_prefix[start:end]
            mark_matches(bucket, bucket[prefix_mask])
            mark_matches(bucket[prefix_mask], bucket[~prefix_mask])
    return has_candidate


def _max_difference_ratio(threshold: float) -> float:
    """Return the maximum ratio of symmetric difference to combined size, plus a rounding margin."""
    return (1 - threshold) / (1 + threshold) + 1e-9


def _max_differing_bits(mismatch_prob: float) -> int:
    """Return the Hamming distance exceeded with probability at most ``MAX_FALSE_NEGATIVE_RATE``."""
    binomial_pmf = (
        comb(BITS, n) * mismatch_prob**n * (1 - mismatch_prob) ** (BITS - n)
        for n in range(BITS, 0, -1)
    )
    return sum(
        tail_prob > MAX_FALSE_NEGATIVE_RATE for tail_prob in accumulate(binomial_pmf)
    )
