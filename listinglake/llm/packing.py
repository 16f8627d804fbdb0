"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, JACM 1985).

A piece longer than 1/(k+1) of the capacity and at most 1/k of it belongs to size class k, and a
sequence of that class is closed once it holds k pieces. The smallest pieces form a final class
that is packed sequentially. Workers need no coordination, so each task tokenizes and packs its own
partition with one open sequence per class, without a shuffle.

Standard Harmonic can leave up to half of a sequence empty, so a piece that would need too much
padding is split: its head exactly fills a slot of the next class, and its tail is reclassified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglake.llm.columns import TOKEN_ID_DTYPE, sanitize_text
from listinglake.llm.tokenizing import DocumentTokenizer
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

SEQUENCE_SCHEMA = """sequence_id bigint, size_class int, n_tokens bigint, ids binary, pieces array<struct<
    doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
IDS_PER_BATCH = 1 << 20


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split into a head of ``length`` tokens and the remaining tail.

        The head is copied so that an open sequence does not keep a long document in memory.
        """
        doc_id, start, doc_tokens, ids = self
        head = DocumentPiece(doc_id, start, doc_tokens, ids[:length].copy())
        return head, DocumentPiece(doc_id, start + length, doc_tokens, ids[length:])


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of ``capacity`` tokens using ``classes`` size classes.

    The padding fraction is at most ``max_padding``, except in the last sequence of a task. A
    ``max_padding`` of 0.5 or more gives standard Harmonic packing, which splits only documents
    that exceed the capacity and pieces of the final class.
    """

    capacity: int = 2048
    classes: int = 16
    max_padding: float = 0.05

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2 or self.max_padding < 0:
            raise ValueError(
                "Packing needs a capacity, two classes and a padding of 0 or more."
            )

    def pack(
        self, documents: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, list[DocumentPiece]]]:
        """Yield ``(size_class, pieces)`` for each sequence as soon as it is closed."""
        open_sequences: dict[int, list[DocumentPiece]] = {}
        sequential_packer = _SequentialPacker(self.capacity, self.classes)
        for doc_id, ids in documents:
            remainder = DocumentPiece(doc_id, 0, len(ids), ids)
            while len(remainder.ids):
                piece, remainder = remainder.cut(self._head_length(len(remainder.ids)))
                size_class = self.capacity // len(piece.ids)
                if size_class >= self.classes or not self._fills_its_share(
                    len(piece.ids)
                ):
                    yield from sequential_packer.add(piece)
                    continue
                open_sequences.setdefault(size_class, []).append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)
        for pending_pieces in open_sequences.values():
            for piece in pending_pieces:
                yield from sequential_packer.add(piece)
        if sequential_packer.pieces:
            yield self.classes, sequential_packer.pieces

    def _head_length(self, length: int) -> int:
        size_class = self.capacity // length
        if size_class >= self.classes or size_class and self._fills_its_share(length):
            return length
        return max(1, self.capacity // (size_class + 1))

    def _fills_its_share(self, length: int) -> bool:
        return self.capacity % length <= self.max_padding * self.capacity


class _SequentialPacker:
    """Packs the final size class in order, carrying any overflow into the next sequence."""

    def __init__(self, capacity: int, size_class: int) -> None:
        self.capacity = self.room = capacity
        self.size_class = size_class
        self.pieces: list[DocumentPiece] = []

    def add(self, piece: DocumentPiece) -> Iterator[tuple[int, list[DocumentPiece]]]:
        while len(piece.ids):
            head, piece = piece.cut(min(self.room, len(piece.ids)))
            self.pieces.append(head)
            self.room -= len(head.ids)
            if not self.room:
                yield self.size_class, self.pieces
                self.pieces, self.room = [], self.capacity


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    packer: HarmonicPacker = HarmonicPacker(),
    id_col: str = "doc_id",
    text_col: str = "text",
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence with its binary ``ids``, padded to capacity, and its ``pieces``.

    Documents are never truncated: every token belongs to exactly one piece. A null or empty text
    produces only the end token. Duplicate rows are each packed, null document ids are passed
    through, other columns are ignored, and empty input produces no sequences.

    Sequence ids combine the partition id and the position within it, so they are not consecutive.
    Task retries are deterministic if the row order is stable, as it is when reading from files.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    padding = np.full(packer.capacity, pad_id, TOKEN_ID_DTYPE)

    def build_row(
        sequence_id: int, size_class: int, pieces: list[DocumentPiece]
    ) -> tuple:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        ids = b"".join([*(piece.ids for piece in pieces), padding[n_tokens:]])
        piece_metadata = [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ]
        return sequence_id, size_class, n_tokens, ids, piece_metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(packer.pack(tokenizer.documents(batches)), first_id)
        rows = (
            build_row(sequence_id, *sequence) for sequence_id, sequence in sequences
        )
        for batch_rows in batched(rows, IDS_PER_BATCH // packer.capacity + 1):
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)

    texts = docs.select(docs[id_col].cast("long"), sanitize_text(docs[text_col]))
    return texts.toDF("doc_id", "text").mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    pieces = sequences.select("sequence_id", "size_class", "ids", inline("pieces"))
    piece_token_ids = expr(
        f"substring(ids, offset * {bytes_per_token} + 1, length * {bytes_per_token})"
    )
    return pieces.withColumn("ids", piece_token_ids)
