"""Check that all jobs handle empty tables and produce scalable query plans."""

import math
import re

import pytest

from listinglake.sources.storage import stage
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import get_physical_plan, write_tables
from tests.support.jobs import JOBS, run_selected_jobs
from tests.support.plans import executed_plans

# Jobs that report on a fixed set of tables, runs or totals return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "silver_transform": 7,
    "warehouse_init": 11,
    "elt_run": 11,
    "scheduled_runs": 3,
    "gold_refresh": 4,
    "catalog_count": 1,
    "catalog_search_page": 1,
}
ML_JOBS = [
    name for name, job in JOBS.items() if job.__module__.split(".")[1] in ("ml", "text")
]
SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    """Run the jobs on empty tables and assert that no query, including writes, uses a slow operator."""
    with executed_plans(spark) as plans:
        results = run_selected_jobs(
            request, spark, write_tables(tmp_path_factory.mktemp("empty"))
        )
    assert plans.text and not re.findall(SLOW_OPERATORS, plans.text)
    return results


@pytest.fixture(scope="module")
def on_extremes(request, spark, tmp_path_factory):
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("extremes"), seed=11)
    with executed_plans(spark) as plans:
        results = run_selected_jobs(request, spark, data_dir)
    assert plans.text and not re.findall(SLOW_OPERATORS, plans.text)
    return results


def test_plan_check_detects_slow_operators_in_staged_tables(spark):
    with executed_plans(spark) as plans:
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert re.findall(SLOW_OPERATORS, plans.text)


@pytest.mark.parametrize("name", ML_JOBS)
def test_scores_are_finite_on_edge_cases(on_extremes, name):
    result_df, rows = on_extremes[name].result()
    scores = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert rows and bool(scores) == ("double" in dict(result_df.dtypes).values())
    assert all(map(math.isfinite, scores))


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(on_empty, name, capsys):
    result_df, rows = on_empty[name].result()
    assert not re.search(SLOW_OPERATORS, get_physical_plan(result_df, capsys))
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gold_daily_price_summary", 0),
        ("normalize_vehicle_attributes", 0),
        ("normalize_shipping_dates", 0),
        ("gold_shipping_cost_by_port", 1),
        ("daily_latest_prices", 1),
        ("deduplicate_reviews", 1),
        ("listing_similar", 1),
        ("price_volatility", 1),
        ("suspicious_discounts", 1),
    ],
)
def test_no_unnecessary_shuffles(spark, tiny_dir, name, shuffles, capsys):
    assert (
        len(
            re.findall(
                r"\) Exchange", get_physical_plan(JOBS[name](spark, tiny_dir), capsys)
            )
        )
        == shuffles
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_physical_plan(JOBS["landed_cost"](spark, tiny_dir), capsys)
    assert (
        "GreaterThan(current_price,0.00)" in plan
        and "IsNotNull(destination_port)" in plan
    )
    assert "estimated_delivery" not in plan and "original_price" not in plan


def test_html_and_json_are_parsed_once(spark, tiny_dir, capsys):
    assert (
        get_physical_plan(JOBS["extract_listings"](spark, tiny_dir), capsys).count(
            "read_pages("
        )
        == 1
    )
    assert (
        get_physical_plan(JOBS["specification_profile"](spark, tiny_dir), capsys).count(
            "from_json("
        )
        == 1
    )
