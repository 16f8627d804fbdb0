"""Test byte-level BPE against tiktoken on full texts and with encode/decode round trips."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from listinglake.llm.bpe import SPLIT_PATTERN, BytePairCodec, split_at_safe_boundaries
from listinglake.llm.columns import token_id_array
from listinglake.llm.queries import token_round_trip
from tests.llm.corpora import TOKENIZER_DIR, make_documents_df, make_edge_case_rows
from tests.support.frames import assert_same_rows, collect_dicts, stored

CODEC = BytePairCodec.from_file(f"{TOKENIZER_DIR}/byte_bpe_multi_50k.tiktoken")
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={}
)


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.text("astl'1.,- \n\r\t 　\x1c日。é́🙂", max_size=30), st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_token_ids(text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    assert "".join(chunks) == text
    assert sum(
        map(REFERENCE_ENCODING.encode_ordinary, chunks), []
    ) == REFERENCE_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize("piece_characters", [2, 16_384])
def test_edge_case_rows(spark, piece_characters):
    encoded = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "ids", CODEC.encode("text", piece_characters)
    )
    actual = collect_dicts(
        encoded.withColumns({"list": token_id_array("ids"), "raw": CODEC.decode("ids")})
    )
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert row["list"] == REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        assert row["raw"] == (row["text"] or "").encode()


def test_long_text_without_boundaries_round_trips(spark):
    df = spark.sql(
        "SELECT repeat(col, 1200000) || 'z' AS text FROM explode(array(' ', 'a'))"
    )
    matches_input = CODEC.decode(CODEC.encode("text")) == col("text").cast("binary")
    assert [row[0] for row in df.select(matches_input).collect()] == [True, True]


def test_partial_utf8_character_decodes_to_raw_bytes(spark):
    packed_ids = np.array([CODEC.ranks[b"\xf0"], CODEC.ranks[b"\x9f"]], "<u4").tobytes()
    assert (
        spark.range(1).select(CODEC.decode(lit(packed_ids))).first()[0] == b"\xf0\x9f"
    )


def test_empty_input(spark):
    assert (
        collect_dicts(
            make_documents_df(spark, []).select(CODEC.decode(CODEC.encode("text")))
        )
        == []
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := REFERENCE_ENCODING.encode_ordinary(row["text"])),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in stored(data_dir, "documents")
    ]
    assert_same_rows(token_round_trip(spark, data_dir), expected)
