"""Tests that each corpus pipeline stage passes its output to the next stage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from corpus_pipeline import STAGES, run
from listinglake.llm.corpus import read_corpus_table
from tests.llm.corpora import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support.frames import collect_dicts, stored

# Of the 18 edge-case rows, exact dedup keeps distinct texts, near dedup drops two, PII keeps all.
EXPECTED_EDGE_CASE_ROW_COUNTS = {"exact_dedup": 15, "minhash_near_dedup": 16, "pii": 18}


def test_injected_documents_are_dropped_or_redacted_at_expected_stage(
    spark, tiny_dir, tmp_path, location
):
    originals = stored(tiny_dir, "documents")
    originals.sort(key=lambda row: -len(set(row["text"].split())))
    first, second, third = (row["text"] for row in originals[:30:10])
    # Synthetic test data, including the email address.
    injected = {
        1001: "Этот текст написан на языке, которого нет среди размеченных документов.",
        1002: first,
        1003: f"{second} and the",
        1004: f"{third[: len(third) // 2]} someone@example.org",
    }
    docs_df = read_corpus_table(spark, tiny_dir)
    rows = [
        (doc_id, text, None, "planted", len(text)) for doc_id, text in injected.items()
    ]
    corpus_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")

    pieces = collect_dicts(run(spark, str(tmp_path), location))
    stage_dfs = [spark.read.parquet(f"{location}/{name}") for name, _ in STAGES[:-1]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    lang_filtered, exact_deduped, near_deduped, redacted = (
        {r["doc_id"]: r for r in collect_dicts(df)} for df in stage_dfs
    )
    assert [
        min(injected.keys() & remaining)
        for remaining in (lang_filtered, exact_deduped, near_deduped)
    ] == [1002, 1003, 1004]
    assert all(
        row["doc_id"] in lang_filtered
        for row in originals
        if len(set(row["text"].split())) > 30
    )
    texts = {row["text"] for row in lang_filtered.values()}
    assert sorted(row["text"] for row in exact_deduped.values()) == sorted(texts)
    assert redacted.keys() == near_deduped.keys() and redacted[1004]["text"].endswith(
        " <EMAIL>"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())

    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert ids_by_doc == dict(
        zip(
            redacted, get_reference_token_ids([r["text"] for r in redacted.values()], 1)
        )
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows(spark, tiny_dir, name, stage):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumns(
        {
            "lang": expr("if(doc_id % 2 = 0, 'xx', NULL)"),
            "source": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
        }
    )
    result_df = stage(spark, docs_df, tiny_dir)
    rows = collect_dicts(result_df)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    if name == "packing":
        assert sum(piece["start"] == 0 for piece in rows) == len(make_edge_case_rows())
    elif name == "language_id":
        assert rows and all(any(map(str.isalpha, row["text"])) for row in rows)
    else:
        assert len(rows) == EXPECTED_EDGE_CASE_ROW_COUNTS[name]


def test_empty_input(spark, tiny_dir, tmp_path):
    read_corpus_table(spark, tiny_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(spark, str(tmp_path)).isEmpty()
