"""Compression-based language identification.

Each language is modeled by a text sample used as a Zstandard raw-content dictionary. A text is
compressed with every dictionary and assigned the language with the smallest output. The text is
rejected if the runner-up language, or compression without a dictionary, performs nearly as well.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from listinglake.llm.columns import map_column, sanitize_text
from listinglake.session import register_module_by_value
from listinglake.sources.storage import stage_with_metrics, staging_scope

register_module_by_value(__name__)

UNDETERMINED = "und"
# Compress in segments, because a long text soon matches itself better than any dictionary.
SEGMENT_BYTES = 2048
# Number of hash slots per sampled excerpt. The extra slots keep collisions rare.
SLOTS_PER_EXCERPT = 4
MAX_COLLECTED_CHARACTERS = 256 * 1024 * 1024
NEUTRAL_BYTES = (string.punctuation + string.digits).encode()
WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def identify(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Return a ``(lang, score, rejected)`` struct computed from the full, untruncated text.

        ``score`` is the fraction of bytes that the best language saves over the runner-up, and the
        text is rejected if it is below ``min_margin``. Ties are broken by language name and score
        0. Null texts and texts without letters are labeled ``und`` and rejected, as is every text
        if the model is empty. Each row is scored independently, and no other column is read.
        """
        return_type = "struct<lang: string, score: double, rejected: boolean>"
        return map_column(
            lambda: _LanguageScorer(self, min_margin).verdict,
            sanitize_text(text),
            return_type,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_documents: int = 256,
    excerpt_characters: int = 1024,
) -> LanguageModel:
    """Build each language's dictionary from excerpts of at most ``sample_documents`` documents.

    Distinct excerpts are sampled by hash, so row order and duplicate rows do not affect the result.
    Excerpts are taken from the middle of each document to avoid headers and footers. Rows with a
    null language or no letters are ignored; if no rows remain, the model is empty.
    """
    text = docs[text_col]
    excerpt_start = greatest(
        lit(1), ((length(text) - excerpt_characters) / 2).cast("int")
    )
    labeled_df = docs.where(docs[lang_col].isNotNull() & text.rlike(r"\p{L}")).select(
        docs[lang_col].cast("string").alias("lang"),
        sanitize_text(substring(text, excerpt_start, excerpt_characters)).alias(
            "excerpt"
        ),
    )
    with staging_scope():
        candidates_df, metrics = stage_with_metrics(
            _sample_candidates(labeled_df, sample_documents),
            size=F.sum(length("excerpt")),
        )
        if (metrics["size"] or 0) > MAX_COLLECTED_CHARACTERS:
            raise ValueError(
                f"{lang_col} has too many languages for samples of this size."
            )
        rows = sorted(candidates_df.collect())
    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, _, excerpt in rows:
        excerpts_by_lang.setdefault(lang, []).append(excerpt)
    samples = {
        lang: excerpts[:sample_documents] for lang, excerpts in excerpts_by_lang.items()
    }
    return LanguageModel(
        {
            lang: b" ".join(map(_normalize_text, excerpts))
            for lang, excerpts in samples.items()
        }
    )


def _sample_candidates(excerpts_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the lowest-hash ``(lang, hash, excerpt)`` candidate per language and slot.

    The result covers at least the ``sample_size`` slots with the lowest hashes. Each task emits at
    most ``sample_size`` excerpts per language, so no language is shuffled to one task in full.
    """

    def sample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample: list[pd.DataFrame] = []
        for pdf in batches:
            sorted_pdf = pd.concat([*sample, pdf]).sort_values(
                "hash", ignore_index=True
            )
            sample = [
                sorted_pdf.drop_duplicates(["lang", "slot"])
                .groupby("lang")
                .head(sample_size)
            ]
        yield from sample

    hashed_df = excerpts_df.withColumn("hash", xxhash64("excerpt"))
    slotted_df = hashed_df.withColumn(
        "slot", pmod("hash", lit(SLOTS_PER_EXCERPT * sample_size))
    )
    by_slot = slotted_df.mapInPandas(
        sample_partition, slotted_df.schema.toNullable()
    ).groupBy("lang", "slot")
    return by_slot.agg(F.min(struct("hash", "excerpt")).alias("first")).select(
        "lang", "first.*"
    )


class _LanguageScorer:
    """Scores texts against a model, building its compressors once and reusing them."""

    def __init__(self, model: LanguageModel, min_margin: float) -> None:
        self.min_margin = min_margin
        self.unaided = _build_compressor(b"")
        self.compressors = {
            lang: _build_compressor(content)
            for lang, content in model.dictionaries.items()
        }

    def verdict(self, text: str) -> tuple[str, float, bool]:
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        normalized = memoryview(_normalize_text(text))
        segments = [
            normalized[i : i + SEGMENT_BYTES]
            for i in range(0, len(normalized), SEGMENT_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(segment)) for segment in segments)

        (best_size, lang), *others = sorted(
            (compressed_size(c), lang) for lang, c in self.compressors.items()
        )
        runner_up_size = min(
            [compressed_size(self.unaided), *(size for size, _ in others)]
        )
        margin = max(0.0, 1 - best_size / runner_up_size)
        return lang, margin, margin < self.min_margin


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip digits and ASCII punctuation, which carry no language signal."""
    return (
        b" "
        + text.lower().encode().translate(WHITESPACE_TO_SPACE, NEUTRAL_BYTES)
        + b" "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
