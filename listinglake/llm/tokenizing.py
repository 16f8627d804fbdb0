"""Tokenize documents with the tokenizers library, caching token ids for each distinct word.

A byte-level BPE tokenizer never merges across a word's leading space, or between a word and the
punctuation after it. Each batch is therefore split at those boundaries, only words missing from the
task's cache are encoded, and the ids are gathered with Arrow. This gives the same result as encoding
each full text and is several times faster. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from listinglake.llm.bpe import split_at_safe_boundaries
from listinglake.llm.columns import TOKEN_ID_DTYPE
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# Each task caches the first CACHED_WORDS short words it sees, which include the frequent ones.
CACHED_WORDS, CACHED_WORD_BYTES = 300_000, 32
WORDS_AT_ONCE = 500_000
BYTES = np.arange(256)
# Bytes that cannot start a UTF-8 whitespace character.
IS_WORD_START = (BYTES > 0x20) & ~np.isin(BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
IS_LETTER = np.isin(BYTES, list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(BYTES, list(string.punctuation.encode()))
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
IS_NON_PRINTABLE = np.isin(BYTES, [*range(0x21), *range(0x7F, 0xA1), 0xAD])
BYTE_TO_UNICODE = np.where(
    IS_NON_PRINTABLE, 0xFF + np.cumsum(IS_NON_PRINTABLE), BYTES
).astype("<u2")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer's JSON definition and its end-of-document token id.

    Special token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentTokenizer:
        """Load a tokenizer file on the driver. Executors do not need access to the file."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, end_id, _splits_before_spaces(json.loads(definition)))

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(doc_id, token_ids)`` per row of ``(doc_id, text)`` batches. Runs on executors."""
        encoder = _Encoder(self.definition)
        end_token = _pack_ids([self.end_id])
        for batch in batches:
            encoded = (encoder.by_word if self.by_word else encoder.whole)(
                batch["text"]
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield doc_id, np.frombuffer(b"".join((ids, end_token)), TOKEN_ID_DTYPE)


class _Encoder:
    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> Iterator[bytes]:
        return (_pack_ids(self._encode(text.as_py())) for text in texts)

    def by_word(self, texts: pa.Array) -> Iterator[memoryview]:
        text_offsets, raw = _offsets_and_bytes(texts.cast(pa.large_binary()))
        word_offsets = _find_word_starts(raw, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        chunks = (
            words.slice(i, WORDS_AT_ONCE)
            for i in range(0, len(word_offsets), WORDS_AT_ONCE)
        )
        id_offsets, ids = _offsets_and_bytes(
            pa.concat_arrays([*map(self._look_up, chunks)])
        )
        bounds = id_offsets[np.searchsorted(word_offsets, text_offsets)].tolist()
        return (ids.data[start:end] for start, end in pairwise(bounds))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word, encoding only cache misses."""
        dict_array = pc.dictionary_encode(words)
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self.known.get, unique_words), object, len(unique_words))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = np.fromiter(
            self._encode_words(dict_array.dictionary.take(misses)), object, len(misses)
        )
        cacheable = (
            pair
            for pair in zip(unique_words[misses], ids[misses])
            if len(pair[0]) <= CACHED_WORD_BYTES
        )
        self.known.update(islice(cacheable, CACHED_WORDS - len(self.known)))
        return pa.array(ids, pa.large_binary()).take(dict_array.indices)

    def _encode_words(self, words: pa.Array) -> Iterator[bytes]:
        """Encode each word. Letter-only words skip the pre-tokenizer, which would not split them."""
        offsets, raw = _offsets_and_bytes(words)
        mapped_text = BYTE_TO_UNICODE[raw].tobytes().decode("utf-16-le")
        alpha_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), r"^ ?\pL+$"
        )
        for (start, end), is_alpha in zip(
            pairwise(offsets.tolist()), np.asarray(alpha_mask).tolist()
        ):
            if is_alpha:
                yield _pack_ids(
                    [token.id for token in self.model.tokenize(mapped_text[start:end])]
                )
            else:
                pieces = split_at_safe_boundaries(raw[start:end].tobytes().decode())
                yield b"".join(_pack_ids(self._encode(piece)) for piece in pieces)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _find_word_starts(raw: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the texts can be split without changing their token ids."""
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((raw[:-1] == ord(" ")) | (raw[:-1] == ord("\n")))
    separators = separators[
        IS_WORD_START[raw[separators + 1]] & ~is_boundary[separators + 1]
    ]
    punctuation = np.flatnonzero(IS_PUNCTUATION[raw[1:]]) + 1
    is_boundary[separators] = True
    is_boundary[separators[raw[separators] == ord("\n")] + 1] = True
    is_boundary[punctuation[IS_LETTER[raw[punctuation - 1]]]] = True
    return np.flatnonzero(is_boundary)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
