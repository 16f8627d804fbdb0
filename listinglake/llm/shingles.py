"""Executor-side helpers for computing word shingles.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle
size produces a single shingle, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    vocabulary, encoded_texts = _dictionary_encode_words(texts)
    unique_words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    for word_ids in encoded_texts:
        word_hashes = vocab_hashes[word_ids]
        num_shingles = max(len(word_ids) - shingle_size + 1, min(len(word_ids), 1))
        shingles = word_hashes[:num_shingles].copy()
        for offset in range(1, min(shingle_size, len(word_ids))):
            shingles *= HASH_MULTIPLIER
            shingles += word_hashes[offset : offset + num_shingles]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def compute_overlap_sizes(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the intersection and union sizes of the shingle sets for each pair of texts.

    The sizes are exact because shingles are compared by their words rather than by hash.
    """
    encoded = _dictionary_encode_words(pa.concat_arrays([left_texts, right_texts]))[1]
    for pair in zip(
        encoded[: len(left_texts)], encoded[len(left_texts) :], strict=True
    ):
        left, right = (
            pc.unique(_encode_shingles(word_ids, shingle_size)) for word_ids in pair
        )
        intersection_size = pc.is_in(left, right).true_count
        yield intersection_size, len(left) + len(right) - intersection_size


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the vocabulary of ``texts`` and each text as an array of vocabulary indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(word_lists.values)
    word_ids = encoded.indices.to_numpy()
    empty_word_id = pc.index(encoded.dictionary, "").as_py()
    ids_per_text = (
        word_ids[start:end] for start, end in pairwise(word_lists.offsets.to_numpy())
    )
    return encoded.dictionary, [ids[ids != empty_word_id] for ids in ids_per_text]


def _encode_shingles(word_ids: np.ndarray, shingle_size: int) -> pa.Array:
    """Encode each shingle's word ids as a fixed-size binary value."""
    num_shingles = max(len(word_ids) - shingle_size + 1, min(len(word_ids), 1))
    padded = np.concatenate([word_ids, np.full(shingle_size, -1, word_ids.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, shingle_size)[
        :num_shingles
    ].copy()
    buffers = [None, pa.py_buffer(windows.reshape(-1))]
    return pa.Array.from_buffers(
        pa.binary(shingle_size * word_ids.itemsize), num_shingles, buffers
    )
