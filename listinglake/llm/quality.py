"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each document is represented by a few text statistics, log- or logit-transformed to be roughly
normal. One Gaussian is fitted per class (good and poor), with its covariance shrunk towards the
pooled covariance and towards a diagonal matrix. The score is the posterior probability of "good":
the sigmoid of the difference between the two log-densities. Each log-density uses a Mahalanobis
distance based on a precomputed Cholesky factor.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from listinglake.llm.columns import map_column, sanitize_text
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

STATISTICS = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "repeated_words",
    "commonest_word",
    "short_words",
    "compressed_size",
)
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
# Repetition is measured per chunk. This bounds memory use and prevents the repetition statistics
# from increasing just because a text is longer.
CHUNK_BYTES = 4096
# Prevents a constant feature from making the covariance matrix singular.
MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. ``whitener`` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_distances = np.square((points - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier that falls back to the smoothed prior if either class has no examples."""

    poor: Gaussian | None
    good: Gaussian | None
    good_share: float

    def score(self, statistics: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a document with these statistics is good."""
        if self.poor is None or self.good is None:
            return lit(self.good_share)

        @arrow_udf("double")
        def compute_posterior(batch: pa.Array) -> pa.Array:
            features = (
                batch.flatten().to_numpy().reshape(len(batch), len(self.good.mean))
            )
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return compute_posterior(statistics)


def document_statistics(text: Column | str) -> Column:
    """Compute the transformed STATISTICS over the full text, as an array of finite doubles.

    Null is treated as an empty string. The result is deterministic and depends only on ``text``.
    """
    return map_column(
        lambda: _StatisticsExtractor().measure,
        sanitize_text(text).cast("binary"),
        "array<double>",
    )


def fit_quality_model(
    examples: DataFrame,
    statistics_col: str = "statistics",
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on all rows labelled 1 (good) or 0 (poor), skipping other and null labels.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of the pooled diagonal. Moments are aggregated in Spark, so only two small
    matrices are collected to the driver. Rows are not deduplicated. If either class has no
    examples, every score is the smoothed fraction of good examples (0.5 if there are none at all).
    """
    moments = _class_moments(
        examples.select(examples[label_col], examples[statistics_col])
    )
    counts = moments[:, 0, 0]
    good_prior = float((counts[1] + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(None, None, good_prior)
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)

    def fit_gaussian(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(pooled_cov) + MIN_VARIANCE)
        cholesky_factor = np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal)
        log_weight = math.log(counts[label]) - np.log(np.diag(cholesky_factor)).sum()
        return Gaussian(means[label], np.linalg.inv(cholesky_factor), float(log_weight))

    return QualityModel(fit_gaussian(0), fit_gaussian(1), good_prior)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the feature vectors per label, after prepending a 1 to each."""
    size = len(STATISTICS) + 1
    upper_indices = np.triu_indices(size)
    valid_df = examples.toDF("label", "x").filter(
        "int(label) IN (0, 1) AND x IS NOT NULL"
    )
    augmented_df = valid_df.selectExpr(
        "int(label) AS label", "array_prepend(x, 1D) AS x"
    )
    sum_exprs = [
        expr(f"sum(x[{i}] * x[{j}])") for i, j in zip(*upper_indices, strict=True)
    ]
    moments = np.zeros((2, size, size))
    for label, *product_sums in augmented_df.groupBy("label").agg(*sum_exprs).collect():
        moments[label][upper_indices] = moments[label].T[upper_indices] = product_sums
    return moments


class _StatisticsExtractor:
    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=1)

    def measure(self, raw: bytes) -> list[float]:
        num_words = num_repeated = top_word_repeats = num_short = compressed_size = 0
        for offset in range(0, len(raw), CHUNK_BYTES):
            chunk = raw[offset : offset + CHUNK_BYTES]
            word_counts = Counter(chunk.split())
            num_chunk_words = word_counts.total()
            num_words += num_chunk_words
            num_repeated += num_chunk_words - len(word_counts)
            top_word_repeats += max(word_counts.values(), default=1) - 1
            num_short += sum(
                count for word, count in word_counts.items() if len(word) <= 3
            )
            compressed_size += len(self.compressor.compress(chunk))
        size = len(raw)
        char_class_counts = (
            size - len(raw.translate(None, chars)) for chars in CHARACTER_CLASSES
        )
        return [
            math.log1p(size),
            math.log((size + 1) / (num_words + 1)),
            math.log((size + 1) / (raw.count(b"\n") + 1)),
            *(_log_odds(count, size) for count in char_class_counts),
            *(
                _log_odds(count, num_words)
                for count in (num_repeated, top_word_repeats, num_short)
            ),
            math.log((compressed_size + 100) / (size + 100)),
        ]


def _log_odds(count: int, total: int) -> float:
    """Return a proportion's log-odds, smoothed so one stray character cannot create an outlier."""
    proportion = (count + 0.2) / (total + 10)
    return math.log((proportion + 0.02) / (1.02 - proportion))
