"""Round-trip tests for bit-packed token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from listinglake.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    pack_bits,
    unpack_bits,
)
from listinglake.llm.queries import stored_tokens
from listinglake.llm.token_files import (
    read_token_files,
    read_token_manifest,
    write_token_files,
)
from listinglake.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    TOKENIZER_FILE,
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support.frames import assert_same_rows, collect_dicts, stored

TOKENIZER = DocumentTokenizer.from_file(TOKENIZER_FILE, end_id=2)


def build_expected_layout(rows):
    """Return the expected ``(doc_id, start, ids)`` tuples in storage order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded = get_reference_token_ids([text for _, text in rows], 2)
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, np.array(ids, "<u4"))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer_and_round_trips(bits):
    for count in (0, 1, 7, 8, 61):
        ids = np.random.default_rng(count).integers(
            2**bits, size=count, dtype=np.uint32
        )
        packed_int = sum(
            value << bits * index for index, value in enumerate(ids.tolist())
        )
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError):
        pack_bits(np.array([1 << 15], np.uint32), 15)


def test_reader_supports_random_access_by_range_and_doc_id():
    rng = np.random.default_rng(0)
    sink = pa.BufferOutputStream()
    sizes = (1, 4095, 300_000, 9, 4087)
    documents = [rng.integers(2**17, size=size, dtype=np.uint32) for size in sizes]
    writer = TokenFileWriter(sink, 17)
    for index, ids in enumerate(documents):
        writer.add(10 * index, ids)
    writer.finish()
    buffer = sink.getvalue()
    all_ids = np.concatenate(documents)
    reader = TokenFileReader(pa.BufferReader(buffer))
    assert len(buffer) < len(all_ids) * 17 / 8 + 1000
    ranges = np.sort(rng.integers(len(all_ids), size=(50, 2)))
    for start, end in [(0, 0), (0, len(all_ids)), *ranges]:
        assert np.array_equal(reader.read(start, end), all_ids[start:end])
    assert all(
        np.array_equal(reader.document(10 * n), ids) for n, ids in enumerate(documents)
    )
    with pytest.raises(KeyError):
        reader.document(15)
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(buffer[:-1]))


def test_edge_case_rows_round_trip_across_small_files_ignoring_orphan_file(
    spark, tmp_path
):
    location = f"{tmp_path}/a corpus"
    write_token_files(
        make_documents_df(spark, make_edge_case_rows()),
        TOKENIZER,
        location,
        ids_per_file=20,
    )
    # Simulate the partial file a task leaves behind when its executor is lost mid-write.
    Path(location, "tokens", "000000-0000-lost.bin").write_bytes(b"cut off")
    expected = [
        dict(doc_id=i, start=offset, ids=ids.tobytes())
        for i, offset, ids in build_expected_layout(make_edge_case_rows())
    ]
    assert_same_rows(read_token_files(spark, location), expected)
    files = collect_dicts(read_token_manifest(spark, location))
    assert len(files) > 3 and {file["bits"] for file in files} == {16}


def test_empty_input(spark, location):
    write_token_files(make_documents_df(spark, []), TOKENIZER, location)
    assert read_token_files(spark, location).isEmpty()


def test_sample_corpus_matches_expected_layout(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        for doc_id, start, ids in build_expected_layout(rows)
    ]
    assert_same_rows(stored_tokens(spark, data_dir), expected)
