"""Byte-level BPE with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from listinglake.llm.columns import TOKEN_ID_DTYPE, map_column, sanitize_text
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern: byte-level BPE encodes each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No SPLIT_PATTERN match or lookahead crosses the start of whitespace, or the boundary between a
# letter or digit and following punctuation. Splitting there does not change the token ids.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]|(?<=[\p{L}\p{N}])[!-/:-@、。，]")
CHUNK_CHARACTERS = 16_384
IDS_PER_DECODE = 65_536


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that convert between text and binary token ids using BPE merge ranks.

    Each row is processed independently, including duplicates, and no other column is read.
    """

    ranks: Mapping[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a file with one base64 token and its rank per line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, text: Column | str, chunk_characters: int = CHUNK_CHARACTERS
    ) -> Column:
        """Encode text as token ids, without special tokens. Null or empty text produces no ids.

        Long text is encoded in chunks of about ``chunk_characters``, which does not affect the ids.
        """
        return map_column(
            lambda: _Tokenizer(self.ranks, chunk_characters).encode,
            sanitize_text(text),
            "binary",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to raw bytes, which are invalid UTF-8 if the ids start or end mid-character.

        Null decodes to empty bytes. An out-of-vocabulary id raises an error.
        """
        return map_column(
            lambda: _Tokenizer(self.ranks).decode, coalesce(ids, lit(b"")), "binary"
        )


def split_at_safe_boundaries(
    text: str, chunk_characters: int = CHUNK_CHARACTERS
) -> Iterator[str]:
    """Split text into chunks, each ending at the first safe boundary after ``chunk_characters``."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_characters):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Tokenizer:
    def __init__(
        self, ranks: Mapping[bytes, int], chunk_characters: int = CHUNK_CHARACTERS
    ):
        self.ranks = ranks
        self.piece_characters = chunk_characters
        self.splitting = self._encoding(SPLIT_PATTERN)
        self.unsplit: tiktoken.Encoding | None = None

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(
                self._encode_piece,
                split_at_safe_boundaries(text, self.piece_characters),
            )
        )

    def decode(self, raw: bytes) -> bytes:
        ids = np.frombuffer(raw, TOKEN_ID_DTYPE)
        chunks = (
            ids[start : start + IDS_PER_DECODE]
            for start in range(0, len(ids), IDS_PER_DECODE)
        )
        return b"".join(self.splitting.decode_bytes(chunk.tolist()) for chunk in chunks)

    def _encode_piece(self, chunk: str) -> bytes:
        if len(chunk) <= 4 * self.piece_characters:
            return _encode_to_bytes(self.splitting, chunk)
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        self.unsplit = self.unsplit or self._encoding(r"(?s).+")
        return b"".join(
            _encode_to_bytes(self.unsplit, m[0])
            for m in regex.finditer(SPLIT_PATTERN, chunk)
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _encode_to_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    return (
        encoding.encode_to_numpy(text, disallowed_special=())
        .astype(TOKEN_ID_DTYPE)
        .tobytes()
    )
