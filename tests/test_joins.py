"""Tests that size- and skew-aware joins return the same rows as standard joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from listinglake.operators import joins
from listinglake.operators.joins import (
    BROADCAST_KEYS_SETTING,
    build_key_selector,
    compute_salt_counts,
    salted_join,
    exclude_keys,
)
from tests.support.frames import assert_same_rows, collect_dicts, get_physical_plan
from tests.support.plans import executed_plans


@pytest.fixture
def only_shuffles(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("only_shuffles")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_spreads_hot_keys_across_partitions(spark, how):
    key_expr = "elt(int(id % 3) + 1, 'hot', NULL, string(id))"
    df = spark.range(9000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('5', 3), ('unused', 4) AS t(key, value)"
    )
    joined_df = salted_join(df, lookup_df, ["key"], "id", how, slice_rows=20)
    assert_same_rows(joined_df, collect_dicts(df.join(lookup_df, "key", how)))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("only_shuffles")
@pytest.mark.parametrize(("limit", "shuffled"), [("1000", False), ("10", True)])
def test_key_selector_applies_broadcast_filter_before_any_shuffle(
    spark, setting, capsys, limit, shuffled
):
    setting(BROADCAST_KEYS_SETTING, limit)
    keys_df = spark.range(0, 60_000, 100).selectExpr("string(id) AS url")
    selected_df = build_key_selector(keys_df)(
        spark.range(50_000).selectExpr("string(id) AS url", "id AS html")
    )
    plan = get_physical_plan(selected_df, capsys)
    assert "BroadcastHashJoin" in plan and ("SortMergeJoin" in plan) == shuffled
    assert plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")
    assert sorted(row.html for row in selected_df.collect()) == list(
        range(0, 50_000, 100)
    )


def test_salt_counts_are_computed_without_writing_files(spark):
    key_counts_df = spark.sql(
        "VALUES ('a', 10), ('b', 11), ('c', 95), (NULL, 30) AS t(key, count)"
    )
    with executed_plans(spark) as plans:
        assert sorted(
            compute_salt_counts(key_counts_df, ["key"], slice_rows=10).values()
        ) == [2, 3, 10]
    assert "WriteFiles" not in plans.text


def test_hot_keys_beyond_salting_limit_join_correctly(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SLICED_KEYS", 3)
    df = spark.range(600).selectExpr("id", "if(id % 2 = 0, 0, id % 20) AS key")
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], "id", slice_rows=5)
    assert_same_rows(joined_df, collect_dicts(df.join(lookup_df, "key")))


@pytest.mark.usefixtures("only_shuffles")
@pytest.mark.parametrize("limit", ["1000", "10"])
def test_exclude_keys_leaves_most_rows_in_their_original_partition(
    spark, setting, limit
):
    setting(BROADCAST_KEYS_SETTING, limit)
    keys_df = spark.range(0, 60_000, 100).selectExpr("nullif(id, 0) AS key")
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS _word"
    )
    remaining_rows = (
        exclude_keys(df, df["key"], keys_df)
        .select("_word", spark_partition_id())
        .collect()
    )
    assert sorted(row_id for row_id, _ in remaining_rows) == [
        n for n in range(50_000) if n % 100
    ]
    assert (
        sum(partition_id != row_id // 12_500 for row_id, partition_id in remaining_rows)
        < 500
    )
