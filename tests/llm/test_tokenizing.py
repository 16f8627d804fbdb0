"""Tests that per-word encoding matches full-text encoding by the tokenizers library."""

import random

import pyarrow as pa
import pytest

from listinglake.llm import tokenizing
from listinglake.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TOKENIZER_DIR,
    TOKENIZER_FILE,
    get_reference_token_ids,
    generate_random_text,
)


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_random_texts_match_reference_with_sliced_batches_and_small_cache(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 500)
    monkeypatch.setattr(tokenizing, "WORDS_AT_ONCE", 300)
    rng = random.Random(0)
    alphabet = "astl'1.,!_<\n   \n\t \u0085  　\x1c日—é🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(5000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_random_text(1, 5000),
        "日本語、" * 9000,
        "",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    batches = [*table[:-1].to_batches(700), *table[-1:].to_batches()]
    tokenizer = DocumentTokenizer.from_file(f"{TOKENIZER_DIR}/{name}.json", end_id=7)
    actual = [ids.tolist() for _, ids in tokenizer.documents(iter(batches))]
    assert tokenizer.by_word == by_word
    assert actual == get_reference_token_ids(texts, 7, f"{TOKENIZER_DIR}/{name}.json")


def test_unicode_letter_classification_is_compatible_with_tokenizers_library():
    code_points = [
        code_point for code_point in range(0x33000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f" é{chr(code_point)}" for code_point in code_points[offset::200])
        for offset in range(200)
    ]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches()
    actual = DocumentTokenizer.from_file(TOKENIZER_FILE, end_id=7).documents(
        iter(batches)
    )
    assert [ids.tolist() for _, ids in actual] == get_reference_token_ids(texts, 7)
