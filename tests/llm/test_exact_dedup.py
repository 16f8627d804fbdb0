"""Tests for exact deduplication against plain Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from listinglake.llm import exact_dedup
from listinglake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from listinglake.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from listinglake.operators.joins import BROADCAST_KEYS_SETTING
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support.frames import assert_same_rows, collect_dicts
from tests.support.plans import executed_plans


def reference_exact_dedup(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": (
                keep_id := select_keep_id(
                    (i for i in ids if i is not None), default=None
                )
            ),
            "group_size": len(ids),
            "kept": doc_id == keep_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_reference(spark, keep, best):
    rows = [
        *make_edge_case_rows(),
        (None, "tie"),
        (-(2**63), "one"),
        (2**63 - 1, "one"),
        (70, "One"),
    ]
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, rows), keep=keep),
        reference_exact_dedup(rows, best),
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (11, 2), (11, 3)])
def test_handles_skew_for_any_partition_count_and_fan_in(spark, partitions, fan_in):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 1100}") for n in range(3000)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows, partitions), fan_in=fan_in
    )
    assert_same_rows(result_df, reference_exact_dedup(rows, min))


def test_run_size_is_bounded_at_every_merge_level_with_skewed_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "PIECE_ENTRIES", 32)
    max_run_sizes = []
    original_best_entries = exact_dedup._best_entries

    def best_entries_spy(runs_df):
        max_run_sizes.append(runs_df.agg(F.max(size("run"))).first()[0])
        return original_best_entries(runs_df)

    monkeypatch.setattr(exact_dedup, "_best_entries", best_entries_spy)
    rows = [(n, f"text {n % 2900}") for n in range(3000)]
    docs_df = make_documents_df(spark, rows[:1000], 1).union(
        make_documents_df(spark, rows[1000:], 15)
    )
    assert_same_rows(
        find_exact_duplicates(docs_df, fan_in=4), reference_exact_dedup(rows, min)
    )
    assert len(max_run_sizes) == 2 and max(max_run_sizes) <= 2 * 32


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"text {n % 40}") for n in range(100)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows, 5), fan_in=2, digest=lambda text: lit(0)
    )
    assert_same_rows(result_df, reference_exact_dedup(rows, min))


def test_drop_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    texts = sorted(row["text"] or "" for row in collect_dicts(deduped_df))
    assert texts == sorted({text or "" for _, text in make_edge_case_rows()})


@pytest.mark.parametrize("broadcast_keys", ["1000", "-1"])
def test_drops_duplicate_that_shares_id_with_retained_row(
    spark, setting, broadcast_keys
):
    setting(BROADCAST_KEYS_SETTING, broadcast_keys)
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (3, None),
        (3, ""),
        (4, "b"),
    ]
    deduped_rows = collect_dicts(drop_exact_duplicates(make_documents_df(spark, rows)))
    actual = sorted((row["text"] or "", row["doc_id"]) for row in deduped_rows)
    assert actual == [("", 3), ("a", 1), ("b", 2), ("c", None)]


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_without_python_udfs(spark, data_dir):
    with executed_plans(spark) as plans:
        actual = collect_dicts(exact_duplicate_groups(spark, data_dir))
    assert "sort_array" in plans.text and not re.search(
        "Python|InArrow|Pandas|RDD", plans.text
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            actual,
            collect_dicts(connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()),
        )
