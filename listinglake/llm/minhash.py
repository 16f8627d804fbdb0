"""MinHash signatures, LSH banding, and sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures are compared
one batch of hashes at a time. Given a uniform prior and m matches in n hashes, the match rate has
the posterior Beta(m + 1, n - m + 1). A pair is pruned as soon as the posterior probability of
meeting the threshold is too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# Each minimum is stored as one byte (Li and König, WWW 2010), so unequal minima collide at this rate.
COLLISION_PROBABILITY = 1 / 256
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Settings for matching sets of ``words``-word shingles at a Jaccard similarity ``threshold``.

    For a pair exactly at the threshold, the false negative rate is at most ``miss_probability``,
    split evenly between banding and pruning. It is far lower for more similar pairs.
    """

    threshold: float = 0.8
    words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 6
    batch_hashes: int = 32
    least_hashes: int = 256
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_probability < 1 and self.words >= 1
        ):
            raise ValueError(
                "The threshold and miss probability must lie between 0 and 1."
            )

    @property
    def bands(self) -> int:
        log_band_miss_prob = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability / 2) / log_band_miss_prob)

    @property
    def hashes(self) -> int:
        required_hashes = max(self.least_hashes, self.bands * self.band_rows)
        return math.ceil(required_hashes / self.batch_hashes) * self.batch_hashes

    def signatures(self, shingle_sets: Iterable[np.ndarray]) -> Iterator[bytes]:
        """Yield a signature for each set of 64-bit shingle hashes, one byte per hash function."""
        rng = np.random.default_rng(self.seed)
        perm_coeffs, rehash_coeffs = (
            rng.integers(2**32, size=(2, self.hashes), dtype=np.uint32) | 1
        )
        for shingles in shingle_sets:
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            minima = np.full(self.hashes, 2**32 - 1, np.uint32)
            for offset in range(0, len(odd_hashes), SHINGLES_PER_BATCH):
                permuted = np.multiply.outer(
                    odd_hashes[offset : offset + SHINGLES_PER_BATCH], perm_coeffs
                )
                np.minimum(minima, permuted.min(axis=0), out=minima)
            yield (minima * rehash_coeffs >> 24).astype(np.uint8).tobytes()

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches needed to avoid pruning after each batch."""
        match_rate = self.threshold + (1 - self.threshold) * COLLISION_PROBABILITY
        hash_counts = range(self.batch_hashes, self.hashes + 1, self.batch_hashes)
        # Each test's false negative rate is at most 1 / (1 - match_rate) times the posterior.
        min_posterior = self.miss_probability / 2 / len(hash_counts) * (1 - match_rate)
        return [
            sum(p < min_posterior for p in posterior_tail_probabilities(match_rate, n))
            for n in hash_counts
        ]

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare two signature matrices row by row and return the indices that pass pruning."""
        active_rows = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches()):
            hash_slice = slice(
                batch_idx * self.batch_hashes, (batch_idx + 1) * self.batch_hashes
            )
            matches += (
                left[active_rows, hash_slice] == right[active_rows, hash_slice]
            ).sum(axis=1)
            active_rows = active_rows[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active_rows


def posterior_tail_probabilities(rate: float, n: int) -> list[float]:
    """Return P(true match rate >= ``rate``) for each of 0 to ``n`` matches in ``n`` hashes.

    This upper tail of the beta distribution equals the binomial CDF for n + 1 trials.
    """
    log_terms = (
        math.log(math.comb(n + 1, m))
        + m * math.log(rate)
        + (n + 1 - m) * math.log1p(-rate)
        for m in range(n + 1)
    )
    return list(accumulate(map(math.exp, log_terms)))
