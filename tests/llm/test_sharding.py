"""Tests that shards cover every row, are balanced by byte size, and are clustered by metadata."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from listinglake.llm import sharding
from listinglake.llm.queries import document_shards
from listinglake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support.frames import collect_dicts, stored


def validate_and_measure_shards(assignments, rows):
    """Assert that every row has a unique slot and return each shard's size in bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    )
    assert actual == Counter(
        (i, len(text) + 8, zlib.crc32(text)) for i, text in encoded_rows
    )
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def assert_shards_balanced(sizes, assignments, num_shards):
    assert sorted(sizes) == list(range(num_shards))
    max_doc_size = max(row["size"] for row in assignments)
    assert all(
        abs(size - sizes.total() / num_shards) <= max_doc_size
        for size in sizes.values()
    )


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    assignments = collect_dicts(document_shards(spark, data_dir))
    assert_shards_balanced(
        validate_and_measure_shards(assignments, texts.items()), assignments, 24
    )
    text_counts = Counter(texts.values())
    max_doc_size = max(row["size"] for row in assignments)
    small_group_rows = [
        row
        for row in assignments
        if text_counts[texts[row["doc_id"]]] * row["size"] <= max_doc_size
    ]
    text_shard_pairs = {
        (texts[row["doc_id"]], row["shard"]) for row in small_group_rows
    }
    assert len(small_group_rows) > len(text_shard_pairs) == len(dict(text_shard_pairs))
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }


def test_balances_skewed_text_and_source_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "POINTS_PER_TASK", 100)
    rows = [(n, generate_random_text(n if n % 3 else 0, 20)) for n in range(3000)]
    total_bytes = sum(len(text) + 8 for _, text in rows)
    source = expr("if(doc_id % 2 = 0, 'hot', string(doc_id % 7))")
    assignments = collect_dicts(
        assign_shards(
            make_documents_df(spark, rows), [source], target_bytes=total_bytes // 7 + 1
        )
    )
    assert_shards_balanced(
        validate_and_measure_shards(assignments, rows), assignments, 7
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(1)
    points = [
        (n, generate_random_text(n, 1 + n % 9), rng.random(), rng.random() ** 4)
        for n in range(400)
    ]
    total_bytes = sum(len(point[1]) + 8 for point in points)

    def compute_extent(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    def split(subset, start_shard, end_shard, start_offset):
        if end_shard - start_shard == 1:
            return {point[0]: start_shard for point in subset}
        axis = max(
            (2, 3),
            key=lambda axis: compute_extent(subset, axis)
            / compute_extent(points, axis),
        )
        ordered = sorted(subset, key=lambda point: point[axis])
        mid_shard = (start_shard + end_shard) // 2
        split_idx = 0
        offset = start_offset
        while (
            offset + (len(ordered[split_idx][1]) + 8) / 2 < mid_shard * total_bytes / 8
        ):
            offset = offset + len(ordered[split_idx][1]) + 8
            split_idx = split_idx + 1
        return split(ordered[:split_idx], start_shard, mid_shard, start_offset) | split(
            ordered[split_idx:], mid_shard, end_shard, offset
        )

    docs_df = spark.createDataFrame(
        points, "doc_id long, text string, x double, y double"
    )
    assignments_df = assign_shards(docs_df, ["x", "y"], shards=8)
    assert {
        row["doc_id"]: row["shard"] for row in collect_dicts(assignments_df)
    } == split(points, 0, 8, 0)


def test_assigns_and_writes_all_rows_with_edge_case_text_and_metadata(spark, location):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    extreme_values = expr(
        "get(array(double('nan'), double('inf'), -1e308, 1e308), int(doc_id % 6))"
    )
    assignments_df = assign_shards(
        docs_df, [extreme_values, lit(None).cast("string"), lit(None).cast("int")], 5
    )
    assert set(
        validate_and_measure_shards(
            collect_dicts(assignments_df), make_edge_case_rows()
        )
    ) <= set(range(5))
    write_shards(docs_df, assignments_df, location)
    written_df = spark.read.parquet(location).select("document.*")
    assert written_df.exceptAll(docs_df).isEmpty() and written_df.count() == len(
        make_edge_case_rows()
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), ["lang"], shards=3).isEmpty()


@pytest.mark.parametrize("size", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 10}])
def test_rejects_missing_invalid_or_conflicting_size_arguments(spark, size):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), ["lang"], **size)


def test_rejects_shard_count_above_broadcast_limit(spark):
    with pytest.raises(ValueError):
        assign_shards(
            make_documents_df(spark, []), ["lang"], shards=sharding.MAX_SHARDS + 1
        )
