"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

    blocks         IDS_PER_BLOCK ids each (the last may have fewer), least significant bit first
    block offsets  the start offset of each block, and the end offset of the last one
    document ids   in storage order
    document ends  the cumulative token count at the end of each document
    trailer        magic, bits per id, ids per block, blocks, documents, documents with a null id

Everything after the blocks is a little-endian 64-bit integer. Documents with a null id come first.
Any contiguous range of ids takes a single read of the blocks that it overlaps.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from listinglake.llm.columns import TOKEN_ID_DTYPE
from listinglake.session import register_module_by_value

register_module_by_value(__name__)

MAGIC = b"TOKBITS1"
TRAILER_FORMAT = "<8s5q"
# A multiple of eight, so that blocks are byte-aligned at any bit width.
IDS_PER_BLOCK = 4096
BLOCKS_PER_WRITE = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into ``bits`` bits each (1 to 32), zero-padding the last byte."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The ids do not fit {bits} bits.")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for id_index, byte_index, shift in _iter_byte_overlaps(bits):
        values = groups[:, id_index]
        packed[:, byte_index] |= (
            values >> shift if shift >= 0 else values << -shift
        ).astype(np.uint8)
    return packed.reshape(-1)[: -(-len(ids) * bits // 8)].tobytes()


def unpack_bits(raw: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    packed = np.zeros((-(-count // 8), bits), np.uint8)
    input_bytes = np.frombuffer(raw, np.uint8)[: packed.size]
    packed.reshape(-1)[: len(input_bytes)] = input_bytes
    groups = np.zeros((len(packed), 8), TOKEN_ID_DTYPE)
    for id_index, byte_index, shift in _iter_byte_overlaps(bits):
        values = packed[:, byte_index].astype(np.uint32)
        groups[:, id_index] |= values << shift if shift >= 0 else values >> -shift
    groups &= (1 << bits) - 1
    return groups.reshape(-1)[:count]


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(id_index, byte_index, shift)`` for each overlap of eight ids with ``bits`` bytes."""
    for id_index in range(8):
        start_bit = id_index * bits
        for byte_index in range(start_bit // 8, (start_bit + bits - 1) // 8 + 1):
            yield id_index, byte_index, 8 * byte_index - start_bit


class TokenFileWriter:
    """Streams documents into a file; only its index and a few blocks are held in memory."""

    def __init__(self, sink: pa.NativeFile, bits: int) -> None:
        self.sink, self.bits = sink, bits
        self.block_offsets = array("q", [0])
        self.doc_ids = array("q")
        self.doc_ends = array("q")
        self.unnamed = self.n_tokens = self.written = 0
        self.pending = [np.empty(0, TOKEN_ID_DTYPE)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.unnamed += doc_id is None
        self.n_tokens += len(ids)
        self.doc_ids.append(doc_id or 0)
        self.doc_ends.append(self.n_tokens)
        self.pending.append(ids)
        full_blocks = (self.n_tokens - self.written) // IDS_PER_BLOCK
        if full_blocks >= BLOCKS_PER_WRITE:
            self._write(full_blocks * IDS_PER_BLOCK)

    def finish(self) -> None:
        self._write(self.n_tokens - self.written)
        for section in (self.block_offsets, self.doc_ids, self.doc_ends):
            self.sink.write(np.asarray(section, "<i8").tobytes())
        counts = len(self.block_offsets) - 1, len(self.doc_ids), self.unnamed
        self.sink.write(
            struct.pack(TRAILER_FORMAT, MAGIC, self.bits, IDS_PER_BLOCK, *counts)
        )

    def _write(self, count: int) -> None:
        if not count:
            return
        ids = np.concatenate(self.pending)
        start = self.block_offsets[-1]
        block_bytes = IDS_PER_BLOCK * self.bits // 8
        end = start + self.sink.write(pack_bits(ids[:count], self.bits))
        self.block_offsets.extend([*range(start + block_bytes, end, block_bytes), end])
        self.pending, self.written = [ids[count:]], self.written + count


class TokenFileReader:
    """Provides random access to a file's token ids, by position or by document."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        trailer_offset = source.size() - struct.calcsize(TRAILER_FORMAT)
        trailer = source.read_at(
            struct.calcsize(TRAILER_FORMAT), max(0, trailer_offset)
        )
        if trailer_offset < 0 or not trailer.startswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        _, self.bits, self.block_ids, n_blocks, n_docs, self.unnamed = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        index_bytes = 8 * (n_blocks + 1 + 2 * n_docs)
        index = np.frombuffer(
            source.read_at(index_bytes, trailer_offset - index_bytes), "<i8"
        )
        self.block_offsets, self.doc_ids, doc_ends = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_bounds = np.concatenate([[0], doc_ends])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.doc_bounds[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        start_block, ids_to_skip = divmod(int(start), self.block_ids)
        start_offset, end_offset = self.block_offsets[
            [start_block, -(-end // self.block_ids)]
        ].tolist()
        raw = self.source.read_at(end_offset - start_offset, start_offset)
        return unpack_bits(raw, self.bits, ids_to_skip + int(end - start))[ids_to_skip:]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document matching ``doc_id``."""
        doc_index = self.unnamed + np.searchsorted(self.doc_ids[self.unnamed :], doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_bounds[doc_index : doc_index + 2])
