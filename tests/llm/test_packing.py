"""Tests for sequence packing: token preservation, pieces per size class, and padding limits."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from listinglake.llm.packing import (
    HarmonicPacker,
    pack_documents,
    explode_sequence_pieces,
)
from listinglake.llm.queries import packed_pieces
from listinglake.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    TOKENIZER_FILE,
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support.frames import collect_dicts, stored

TOKENIZER = DocumentTokenizer.from_file(TOKENIZER_FILE, end_id=1)


def sum_contiguous_lengths(pieces, key_col, offset_col):
    """Return the total length per ``key_col``, asserting its pieces are contiguous from 0."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[key_col]] and piece["length"] > 0
        totals[piece[key_col]] += piece["length"]
    return totals


def test_sample_corpus_packs_all_tokens_with_little_padding(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    ids_by_doc = dict(
        zip(texts, get_reference_token_ids(texts.values(), 1), strict=True)
    )
    pieces = collect_dicts(packed_pieces(spark, data_dir))
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        i: len(token_ids) for i, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.985 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize(
    "method",
    [
        HarmonicPacker(),
        HarmonicPacker(100, 5, 0.0),
        HarmonicPacker(7, 16, 0.1),
        HarmonicPacker(1, 2, 0.0),
    ],
)
def test_size_class_sets_piece_count_and_only_last_sequence_may_exceed_max_padding(
    method,
):
    rng = random.Random(1)
    lengths = [rng.randint(1, 3 * method.capacity) for _ in range(2000)]
    sequences = list(
        method.pack((n, np.arange(length)) for n, length in enumerate(lengths))
    )
    ids_by_doc = defaultdict(list)
    for sequence_number, (size_class, pieces) in enumerate(sequences, 1):
        padding = method.capacity - sum(len(piece.ids) for piece in pieces)
        assert padding >= 0
        assert (
            padding <= method.max_padding * method.capacity
            or sequence_number == len(sequences)
        )
        if size_class < method.classes:
            piece_classes = [method.capacity // len(piece.ids) for piece in pieces]
            assert piece_classes == [size_class] * size_class
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert all(
        sorted(ids_by_doc[n]) == list(range(length)) for n, length in enumerate(lengths)
    )


def test_documents_are_not_split_when_max_padding_is_high():
    lengths = [7, 5, 4, 4, 6, 4]
    sequences = HarmonicPacker(12, 4, 0.5).pack(
        (n, np.arange(size)) for n, size in enumerate(lengths)
    )
    packed = [
        (size_class, [piece.doc_id for piece in pieces])
        for size_class, pieces in sequences
    ]
    assert packed == [(1, [0]), (2, [1, 4]), (3, [2, 3, 5])]


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    rows = make_edge_case_rows()
    sequences_df = pack_documents(
        make_documents_df(spark, rows),
        TOKENIZER,
        HarmonicPacker(capacity=256),
        pad_id=9,
    )
    for row in collect_dicts(sequences_df):
        padding = np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :]
        assert padding.tolist() == [9] * (256 - row["n_tokens"])
    actual = Counter(
        (piece["doc_id"], *indexed_token)
        for piece in collect_dicts(explode_sequence_pieces(sequences_df))
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = zip(
        rows, get_reference_token_ids([text for _, text in rows], 1), strict=True
    )
    assert actual == Counter(
        (row[0], *indexed_token)
        for row, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER).isEmpty()
