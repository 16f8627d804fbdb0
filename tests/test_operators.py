"""Tests comparing generic operators to brute-force results, with and without hot-key splitting."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from listinglake.graph.recommendations import similar_item_rank
from listinglake.operators import components, ordered
from listinglake.operators.grouping import prepare_skew_join_lookup, get_top_k_per_key
from listinglake.operators.ordered import (
    MAX,
    MIN,
    PRECEDING,
    SUM,
    WHOLE_KEY,
    RunningAggregate,
)
from listinglake.operators.pagerank import pagerank
from listinglake.operators.quantiles import (
    compute_distribution,
    mean,
    compute_medians,
    quantile,
)
from listinglake.operators.temporal import as_of_join, with_trailing_aggregates
from listinglake.schemas import LONG, STRING, TIMESTAMP, struct
from listinglake.sources.literals import create_literal_df
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    get_physical_plan,
    stored,
)

EDGE_SCHEMA = struct(a=STRING, b=STRING)


@pytest.fixture(params=["plain", "split"])
def either_route(request):
    if request.param == "split":
        request.getfixturevalue("hot_keys")


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys (one null), many small keys and long runs of null values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            make_timestamp(hours=6 * step),
            None if 100 < step < 300 else rng.choice([None, *range(-20, 20)]),
        )
        for step in rng.sample(range(600), 600)
    ]
    return create_literal_df(
        spark, rows, struct(key=STRING, time=TIMESTAMP, value=LONG)
    )


def group_by_key(df):
    groups = defaultdict(list)
    for row in sorted(collect_dicts(df), key=lambda row: row["time"]):
        groups[row["key"]].append(row)
    return groups


def known(rows):
    return [row["value"] for row in rows if row["value"] is not None]


@pytest.mark.usefixtures("either_route")
def test_running_aggregates(events):
    aggregates = {
        "place": ordered.ROW_NUMBER,
        "before": ordered.previous_row("value"),
        "low": RunningAggregate(MIN, "value"),
        "high": RunningAggregate(MAX, "value", PRECEDING),
        "total": RunningAggregate(SUM, "value", WHOLE_KEY),
    }
    expected = [
        {
            **row,
            "place": i + 1,
            "before": {"value": rows[i - 1]["value"]} if i else None,
            "low": min(known(rows[: i + 1]), default=None),
            "high": max(known(rows[:i]), default=None),
            "total": sum(known(rows)) if known(rows) else None,
        }
        for rows in group_by_key(events).values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        ordered.with_running_aggregates(events, ["key"], ["time"], aggregates), expected
    )


@pytest.mark.usefixtures("either_route")
def test_global_row_number_in_descending_order(events):
    rows = collect_dicts(
        ordered.with_row_number(events, [], [desc("time")], start=0).orderBy(
            desc("time")
        )
    )
    assert [row["pos"] for row in rows] == list(range(600))


def test_hot_key_is_detected_and_split(spark):
    df = spark.range(1_500_000).selectExpr("id", "if(id % 3 = 0, -1, id div 5) AS key")
    hot_keys = ordered.find_hot_keys(df, ["key"])
    assert len(hot_keys.hashes) == 1 and hot_keys.ranges >= 4
    numbered_df = ordered.with_row_number(df, ["key"], ["id"], start=0, hot=hot_keys)
    assert numbered_df.where("key = -1 AND pos * 3 = id").count() == 500_000


@pytest.mark.usefixtures("either_route")
def test_exact_quantiles(events):
    probabilities = {"least": 0, "q1": 0.25, "middle": 0.5, "most": 1}
    quantile_exprs = [
        quantile("value", probability).alias(name)
        for name, probability in probabilities.items()
    ]
    groups = compute_distribution(events, ["key"], "value").groupBy("key")
    expected = [
        {
            "key": key,
            "mean": statistics.fmean(values) if values else None,
            **{
                name: np.quantile(values, probability) if values else None
                for name, probability in probabilities.items()
            },
        }
        for key, rows in group_by_key(events).items()
        for values in [known(rows)]
    ]
    assert_same_rows(groups.agg(mean("value").alias("mean"), *quantile_exprs), expected)
    expected_median = statistics.median(known(collect_dicts(events)))
    assert compute_medians(events, plain="value", none="NULL") == {
        "plain": expected_median,
        "none": None,
    }


@pytest.mark.usefixtures("either_route")
def test_trailing_windows_include_start_and_exclude_end(events):
    result_df = with_trailing_aggregates(
        events,
        ["key"],
        "time",
        3,
        {"high": RunningAggregate(MAX, "value"), "n": RunningAggregate(SUM, "1")},
    )
    expected = [
        {
            **row,
            "high": max(known(window_rows), default=None),
            "n": len(window_rows) or None,
        }
        for rows in group_by_key(events).values()
        for row in rows
        for window_rows in [
            [r for r in rows if timedelta(0) < row["time"] - r["time"] <= timedelta(3)]
        ]
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("either_route")
def test_as_of_join(spark, events):
    request_rows = [
        (key, make_timestamp(day), n)
        for key in ("hot", "k1", "?")
        for day in range(-1, 160)
        for n in (1, 2)
    ]
    history, expected = group_by_key(events), []
    for key, time, n in request_rows:
        values = [None, *(row["value"] for row in history[key] if row["time"] <= time)]
        expected.append({"key": key, "time": time, "n": n, "value": values[-1]})
    requests_df = create_literal_df(
        spark, request_rows, struct(key=STRING, time=TIMESTAMP, n=LONG)
    )
    assert_same_rows(as_of_join(requests_df, events, "key", "time"), expected)


def test_top_k_applies_partial_limit_before_shuffle(events, capsys):
    assert "row_number(), 3, Partial" in get_physical_plan(
        get_top_k_per_key(events, ["key"], ["time"], 3), capsys
    )
    with pytest.raises(ValueError, match="k must be"):
        get_top_k_per_key(events, ["key"], ["time"], 5_000)


def test_aqe_splits_hot_key_when_joining_to_aggregate(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = df.join(prepare_skew_join_lookup(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_connected_components_with_long_chains_and_hubs_across_tasks(
    spark, monkeypatch, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    rng = random.Random(5)
    chain = rng.sample([f"c{n}" for n in range(150)], 150)
    star = ["é hub", *(f"s{n}" for n in range(200))]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("", "x"),
        ("x", ""),
    ]
    edges = rng.sample(edges, len(edges)) + [("loop", "loop"), ("half", None)]
    result_df = components.connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA)
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ["", "x"])
        for node in component
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def dense_pagerank(edges, iterations):
    adjacency = pd.crosstab(*map(np.array, zip(*edges)))
    nodes = adjacency.index.union(adjacency.columns)
    adjacency = adjacency.reindex(index=nodes, columns=nodes, fill_value=0).to_numpy()
    out_degrees, scores = adjacency.sum(axis=1), np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        contributions = (scores / np.maximum(out_degrees, 1)) @ adjacency
        scores = (0.15 + 0.85 * scores[out_degrees == 0].sum()) / len(
            nodes
        ) + 0.85 * contributions
    return [
        {
            "node": node,
            "score": score,
            "in_links": int(in_degree),
            "out_links": int(out_degree),
        }
        for node, score, in_degree, out_degree in zip(
            nodes, scores, adjacency.sum(axis=0), out_degrees
        )
    ]


@pytest.mark.usefixtures("hot_keys")
def test_pagerank_with_hub_and_dangling_nodes(spark):
    rng = random.Random(9)
    sources = [rng.choice([0, rng.randrange(30)]) for _ in range(200)]
    edges = {(str(source), str(rng.randrange(3, 40))) for source in sources}
    assert_same_rows(
        pagerank(create_literal_df(spark, edges, EDGE_SCHEMA), 7),
        dense_pagerank(edges, 7),
    )


def test_similar_item_rank_matches_dense_pagerank(spark, data_dir):
    similar_pairs = {
        (r["listing_ref_no"], r["similar_ref_no"])
        for r in stored(data_dir, "silver_similar")
    }
    edges = [
        (source, target)
        for source, target in similar_pairs
        if target not in (None, source)
    ]
    ranks_df = similar_item_rank(spark, data_dir).withColumnRenamed("ref_no", "node")
    assert_same_rows(ranks_df, dense_pagerank(edges, 20))
