"""Tests for model accuracy on held-out data and for leakage of future data."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from listinglake.ml import (
    anomalies,
    demand,
    monitoring,
    price_advice,
    price_model,
    recommender,
    scoring,
)
from listinglake.ml.regression import Model
from listinglake.schemas import TABLES
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import VersionStore, read_published
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    run_sql,
    stored,
    table,
)

CUTOFF = datetime(2026, 5, 1)
FIRST_PRICES_SQL = """SELECT ref_no, min(scraped_at) AS scraped_at,
    arg_min(current_price, scraped_at) AS actual_price
    FROM silver_parts JOIN silver_prices USING (ref_no, scraped_at)
    WHERE current_price > 0 GROUP BY ref_no"""
FIRST_SNAPSHOTS_SQL = """SELECT ref_no, min(scraped_at) AS scraped_at,
    first(product_name ORDER BY scraped_at) AS product_name FROM silver_parts GROUP BY ref_no"""


def median_abs_log_error(pairs):
    return statistics.median(
        abs(math.log(float(predicted) / float(actual))) for predicted, actual in pairs
    )


def overwrite_column_since(df, cutoff, column, value):
    return df.withColumn(
        column, when(col("scraped_at") < cutoff, col(column)).otherwise(value)
    )


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_similar"
    )


def test_fair_price_model_halves_baseline_error_without_leakage(
    spark, data_dir, silver, location
):
    examples = run_sql(data_dir, FIRST_PRICES_SQL)
    median_price = statistics.median(
        e["actual_price"] for e in examples if e["scraped_at"] < CUTOFF
    )
    result_df = price_model.fair_price_model(spark, data_dir, location)
    assert_same_rows(
        result_df.drop("predicted_price"),
        [e for e in examples if e["scraped_at"] >= CUTOFF],
    )
    pairs = result_df.select("predicted_price", "actual_price").collect()
    assert median_abs_log_error(pairs) <= 0.5 * median_abs_log_error(
        (median_price, actual) for _, actual in pairs
    )
    assert Model.load(spark, location).card["test_error"] == pytest.approx(
        median_abs_log_error(pairs)
    )

    parts_df, prices_df, _ = silver
    inflated_prices_df = overwrite_column_since(
        prices_df, CUTOFF, "current_price", col("current_price") * 9
    )
    rerun_df = price_model.predict_fair_prices(
        price_model.build_price_examples(parts_df, inflated_prices_df), location
    )
    assert_same_rows(
        rerun_df.drop("actual_price"), collect_dicts(result_df.drop("actual_price"))
    )


def test_model_trained_on_one_example_handles_unseen_feature_values(spark, location):
    outlier_features = {
        "product_name": "unseen",
        "mileage": "2000000000",
        "reg_year_month": "0001",
    }
    snapshots = [
        {"ref_no": str(n), "scraped_at": make_timestamp(90 * min(n, 1))}
        for n in range(3)
    ]
    parts_df = table(
        spark,
        "silver_parts",
        [snapshots[0], snapshots[1], snapshots[2] | outlier_features],
    )
    prices_df = table(
        spark, "silver_prices", [s | {"current_price": Decimal(40)} for s in snapshots]
    )
    predictions_df = price_model.predict_fair_prices(
        price_model.build_price_examples(parts_df, prices_df), location
    )
    assert [row.predicted_price for row in predictions_df.collect()] == pytest.approx(
        [40, 40]
    )


def test_weekly_retraining(spark, data_dir, location):
    examples = run_sql(data_dir, FIRST_PRICES_SQL)
    weeks = sorted(
        price_model.price_model_retraining(spark, data_dir, location).collect()
    )
    assert [week.week_start for week in weeks] == [
        date(2026, 5, day) for day in (4, 11, 18, 25)
    ]
    for previous_week, week in zip([None, *weeks], weeks):
        day_prices = [
            ((e["scraped_at"].date() - week.week_start).days, e["actual_price"])
            for e in examples
        ]
        y_train, y_test = [p for day, p in day_prices if day < 0], [
            p for day, p in day_prices if 0 <= day < 7
        ]
        assert (week.train_rows, week.test_rows) == (len(y_train), len(y_test))
        baseline_error = median_abs_log_error(
            (statistics.median(y_train), price) for price in y_test
        )
        assert (
            week.baseline_error == pytest.approx(baseline_error)
            and week.model_error <= 0.7 * baseline_error
        )
        assert week.degraded == bool(
            previous_week and week.model_error > 1.2 * previous_week.model_error
        )
    model_card = Model.load(spark, f"{location}/2026-05-25").card
    assert (model_card["training_rows"], model_card["model_error"]) == (
        weeks[-1].train_rows,
        weeks[-1].model_error,
    )


def test_viewer_model_beats_median_baseline_without_leakage(
    spark, data_dir, silver, location
):
    labeled_rows = run_sql(
        data_dir, "SELECT * FROM silver_parts WHERE people_viewing >= 0"
    )
    y_train = [
        row["people_viewing"] for row in labeled_rows if row["scraped_at"] < CUTOFF
    ]
    result_df = demand.viewer_demand_model(spark, data_dir, location)
    actual, predicted = np.array(
        result_df.select("actual_viewers", "predicted_viewers").collect()
    ).T
    assert len(actual) == len(labeled_rows) - len(y_train) and predicted.min() >= 0
    assert (
        np.abs(actual - predicted).mean()
        <= 0.8 * np.abs(actual - statistics.median(y_train)).mean()
    )

    parts_df, prices_df, _ = silver
    inflated_viewers_df = overwrite_column_since(
        parts_df, CUTOFF, "people_viewing", col("people_viewing") + 500
    )
    rerun_df = demand.estimate_viewers(inflated_viewers_df, prices_df, location)
    assert_same_rows(
        rerun_df.drop("actual_viewers"), collect_dicts(result_df.drop("actual_viewers"))
    )


def test_volume_forecast_beats_mean_baseline_without_leakage(spark, large_dir):
    forecast_start = date(2026, 5, 4)
    weekly_counts = Counter()
    train_counts = Counter()
    for row in run_sql(
        large_dir,
        f"SELECT * FROM ({FIRST_SNAPSHOTS_SQL}) WHERE product_name IS NOT NULL",
    ):
        day = row["scraped_at"].date()
        weekly_counts[row["product_name"], day - timedelta(day.weekday())] += 1
        train_counts[row["product_name"]] += day < forecast_start
    result_df = demand.listing_volume_forecast(spark, large_dir)
    rows = result_df.collect()
    assert {row[:2] for row in rows} == {
        (product, forecast_start + timedelta(7 * n))
        for product in +train_counts
        for n in range(4)
    }
    assert all(row.actual_listings == weekly_counts[row[:2]] for row in rows)
    squared_error = sum(
        (row.actual_listings - row.forecast_listings) ** 2 for row in rows
    )
    assert squared_error <= 0.8 * sum(
        (row.actual_listings - train_counts[row[0]] / 22) ** 2 for row in rows
    )

    [parts_df] = read_tables(spark, large_dir, "silver_parts")
    rerun_df = demand.forecast_volume(
        parts_df.where(col("scraped_at") < forecast_start)
    )
    assert_same_rows(
        rerun_df.drop("actual_listings"),
        collect_dicts(result_df.drop("actual_listings")),
    )


def test_recommender_beats_popularity_baseline_without_leakage(
    spark, data_dir, silver, location
):
    seen_before_cutoff = {
        row["ref_no"]: row["scraped_at"] < CUTOFF
        for row in run_sql(data_dir, FIRST_SNAPSHOTS_SQL)
    }
    test_links, train_links = defaultdict(set), set()
    for row in stored(data_dir, "silver_similar"):
        source, target = row["listing_ref_no"], row["similar_ref_no"]
        if (
            row["tag"] != "SPONSORED"
            and seen_before_cutoff.get(target)
            and source != target
        ):
            if seen_before_cutoff.get(source) is False:
                test_links[source].add(target)
            if row["scraped_at"] < CUTOFF:
                train_links.add((source, target))
    result_df = recommender.similar_parts_recommender(spark, data_dir, location)
    recommendations = defaultdict(set)
    for row in result_df.collect():
        recommendations[row.ref_no].add(row.recommended_ref_no)
    assert recommendations.keys() == {
        ref for ref, seen in seen_before_cutoff.items() if not seen
    }
    assert all(
        len(refs) == 10 and all(map(seen_before_cutoff.get, refs))
        for refs in recommendations.values()
    )
    popular_refs = {
        ref
        for ref, _ in Counter(sorted(target for _, target in train_links)).most_common(
            10
        )
    }
    hit_rate = np.mean(
        [bool(targets & recommendations[ref]) for ref, targets in test_links.items()]
    )
    assert hit_rate >= min(
        0.9,
        2 * np.mean([bool(targets & popular_refs) for targets in test_links.values()]),
    )
    [card_path] = Path(location).glob("*/card.json")
    assert json.loads(card_path.read_text())["hit_rate"] == pytest.approx(hit_rate)

    parts_df, _, similar_df = silver
    rerun_df = recommender.publish_recommendations(
        parts_df, similar_df.where(col("scraped_at") < CUTOFF), location
    )
    assert_same_rows(rerun_df, collect_dicts(result_df))


def test_extreme_price_outliers_are_flagged(spark, large_dir, location):
    offers = run_sql(
        large_dir,
        """SELECT ref_no, product_name IS NOT NULL AND count(*) OVER category >= 20
            AND abs(log10(current_price / median(current_price::DOUBLE) OVER category)) >= 1
            AS gross
        FROM (FROM silver_parts QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY ref_no))
        JOIN silver_prices USING (ref_no, scraped_at) WHERE current_price > 0
        WINDOW category AS (PARTITION BY product_name)""",
    )
    result_df = anomalies.listing_anomaly_scores(spark, large_dir, location)
    rows = result_df.orderBy(desc("anomaly_score"), "ref_no").collect()
    num_flagged = -(-len(offers) // 20)
    assert [row.flagged for row in rows] == [True] * num_flagged + [False] * (
        len(offers) - num_flagged
    )
    outliers = {offer["ref_no"] for offer in offers if offer["gross"]}
    assert len(outliers) >= 20 and sum(
        row.ref_no in outliers for row in rows[:num_flagged]
    ) >= 0.7 * len(outliers)

    inputs_df = anomalies.build_offer_inputs(
        *read_tables(spark, large_dir, "silver_parts", "silver_prices")
    )
    rescored_df = anomalies.score_offers(Model.load(spark, location), inputs_df)
    assert_same_rows(
        rescored_df.select(result_df.columns[:3]),
        collect_dicts(result_df.drop("flagged")),
    )


def make_synthetic_market(spark, num_listings, **column_exprs):
    """Build parts and prices DataFrames from SQL expressions over the listing index ``n``."""
    df = spark.range(num_listings).selectExpr("id", "id AS n", "string(id) AS ref_no")
    df = df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    return [df.to(TABLES[name]) for name in ("silver_parts", "silver_prices")]


def test_price_model_handles_high_cardinality_categories(spark, location):
    parts_df, prices_df = make_synthetic_market(
        spark,
        35_000,
        scraped_at="if(n < 30000, TIMESTAMP'2026-04-01', TIMESTAMP'2026-05-02')",
        product_name="string(n % 5000)",
        model="string(n % 1499)",
        current_price="""exp(3 + pmod(hash(n % 5000), 100) / 25 + pmod(hash(n % 1499, 1), 100) / 300
            + pmod(hash(n, 2), 100) / 500) * if(n % 53 = 0, 100, 1)""",
    )
    result_df = price_model.predict_fair_prices(
        price_model.build_price_examples(parts_df, prices_df), location
    )
    pairs = result_df.select("predicted_price", "actual_price").collect()
    median_price = statistics.median(actual for _, actual in pairs)
    assert len(pairs) == 5000
    assert median_abs_log_error(pairs) <= 0.15 * median_abs_log_error(
        (median_price, actual) for _, actual in pairs
    )


def test_retraining_triggers_only_on_data_volume_or_model_degradation(spark, location):
    # 100 initial examples, then weekly batches of 10, 20, 10, 0, 10 and 10; the last two at doubled prices.
    week_expr = "get(array(-1, -1, -1, -1, -1, -1, -1, -1, -1, -1, 0, 1, 1, 2, 4, 5), int(n div 10))"
    parts_df, prices_df = make_synthetic_market(
        spark,
        160,
        scraped_at=f"timestamp(DATE'2026-03-02' + 7 * {week_expr})",
        product_name="string(n % 5)",
        current_price="pow(2, n % 5) * (10 + n % 2) * if(n < 140, 1, 2)",
    )
    examples_df = price_model.build_price_examples(parts_df, prices_df)
    weeks = sorted(monitoring.monitor_model(examples_df, location).collect())
    assert [(*week[1:5], week.decision) for week in weeks] == [
        (1, 100, 10, 10, "keep"),
        (1, 100, 20, 30, "volume"),
        (2, 130, 10, 10, "keep"),
        (2, 130, 0, 10, "keep"),
        (2, 130, 10, 20, "degraded"),
        (3, 150, 10, 10, "keep"),
    ]
    first_week_prices = [2 ** (n % 5) * (10 + n % 2) for n in range(10)]
    assert weeks[0].baseline_error == pytest.approx(
        median_abs_log_error((42, p) for p in first_week_prices)
    )
    assert (
        weeks[0].model_error < 0.06
        and weeks[3].model_error is weeks[3].baseline_error is None
    )
    assert read_published(spark, f"{location}/alerts").collect() == [weeks[4]]
    assert len(VersionStore(spark, f"{location}/models").committed()) == 3
    assert Model.load(spark, f"{location}/models").card["reason"] == "degraded"
    assert monitoring.RetrainingPolicy(20, 0.1).decide([0.1, 1.0], 11, 100) == "volume"


def test_serving_model_beats_median_baseline_on_held_out_weeks(spark, data_dir):
    weeks = sorted(monitoring.triggered_retraining(spark, data_dir).collect())
    assert weeks[-1].train_rows + weeks[-1].new_rows == len(
        run_sql(data_dir, FIRST_PRICES_SQL)
    )
    eligible_weeks = [
        week for week in weeks if week.train_rows >= 500 and week.test_rows >= 30
    ]
    assert eligible_weeks and all(
        week.model_error <= 0.7 * week.baseline_error for week in eligible_weeks
    )


def test_regional_forecast_beats_mean_baseline_without_leakage(spark, large_dir):
    forecast_start = date(2026, 5, 4)
    new_listings = run_sql(
        large_dir,
        """SELECT destination_port, product_name, date_trunc('week', scraped_at)::DATE AS week
        FROM (SELECT ref_no, destination_port, min(scraped_at) AS scraped_at FROM silver_shipping
              WHERE destination_port IS NOT NULL GROUP BY ALL)
        LEFT JOIN silver_parts USING (ref_no, scraped_at)""",
    )
    weekly_counts = Counter(tuple(row.values()) for row in new_listings)
    train_counts = Counter(
        key[:2] for key in weekly_counts.elements() if key[2] < forecast_start
    )
    result_df = demand.regional_volume_forecast(spark, large_dir)
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(train_counts, 4)
    assert all(row.actual_listings == weekly_counts[row[:3]] for row in rows)
    residuals = []
    residuals_by_port_week = defaultdict(float)
    for row in rows:
        residuals.append(
            row.actual_listings
            - np.array([row.forecast_listings, train_counts[row[:2]] / 22])
        )
        residuals_by_port_week[row.destination_port, row.week_start] += residuals[-1]
    for errors, max_error_ratio in (
        (residuals, 0.85),
        (list(residuals_by_port_week.values()), 0.5),
    ):
        assert np.divide(*np.square(errors).sum(axis=0)) <= max_error_ratio

    tables = read_tables(spark, large_dir, "silver_shipping", "silver_parts")
    rerun_df = demand.forecast_regional_volume(
        *(df.where(col("scraped_at") < forecast_start) for df in tables)
    )
    assert_same_rows(
        rerun_df.drop("actual_listings"),
        collect_dicts(result_df.drop("actual_listings")),
    )


def test_saved_models_score_new_records_independently(spark, data_dir, location):
    result_df = scoring.score_new_listings(spark, data_dir, location)
    rows_by_key = {row["source_key"]: row for row in collect_dicts(result_df)}
    pending_records = run_sql(
        data_dir,
        """SELECT source_key, raw_json->'specifications'->>'Product Name' AS product_name
        FROM bronze_listings ANTI JOIN silver_parts USING (ref_no, scraped_at)
        WHERE ref_no <> ''""",
    )
    assert rows_by_key.keys() == {record["source_key"] for record in pending_records}
    priced_rows = [
        row for row in rows_by_key.values() if (row["asking_price"] or 0) > 0
    ]
    assert priced_rows == [
        row for row in rows_by_key.values() if row["anomaly_score"] is not None
    ]
    pairs = [(row["predicted_price"], row["asking_price"]) for row in priced_rows]
    median_price = statistics.median(
        e["actual_price"] for e in run_sql(data_dir, FIRST_PRICES_SQL)
    )
    assert median_abs_log_error(pairs) <= 0.5 * median_abs_log_error(
        (median_price, actual) for _, actual in pairs
    )
    scores = np.array([row["anomaly_score"] for row in priced_rows])
    is_outlier = np.array(
        [median_abs_log_error([pair]) > math.log(10) for pair in pairs]
    )
    assert scores[is_outlier].min() > np.median(scores[~is_outlier])

    latest_category_sql = "SELECT ref_no, last(product_name ORDER BY scraped_at) FROM silver_parts GROUP BY 1"
    category_by_ref = dict(
        row.values() for row in run_sql(data_dir, latest_category_sql)
    )
    recommendations = {
        key: row["recommended_ref_no"] for key, row in rows_by_key.items()
    }
    assert all(
        ref in category_by_ref.keys() - {rows_by_key[key]["ref_no"]}
        for key, ref in recommendations.items()
    )
    known_category_records = [
        r
        for r in pending_records
        if r["product_name"] in filter(None, category_by_ref.values())
    ]
    matches = [
        category_by_ref[recommendations[r["source_key"]]] == r["product_name"]
        for r in known_category_records
    ]
    assert np.mean(matches) > 0.9

    bronze_df, parts_df = read_tables(
        spark, data_dir, "bronze_listings", "silver_parts"
    )
    scored_subset_df = scoring.score_records(
        bronze_df.where("source_key < '4'"), parts_df, location
    )
    assert_same_rows(
        scored_subset_df, [row for key, row in rows_by_key.items() if key < "4"]
    )
    assert len(VersionStore(spark, f"{location}/price").committed()) == 1


def test_price_recommendations_cover_all_listings_and_correct_outliers(spark, data_dir):
    result_pdf = price_advice.dynamic_price_recommendation(spark, data_dir).toPandas()
    assert sorted(result_pdf.ref_no) == sorted(
        row["ref_no"] for row in run_sql(data_dir, FIRST_SNAPSHOTS_SQL)
    )
    assert (
        result_pdf.recommended_price > 0
    ).all() and result_pdf.current_price.isna().any()
    result_pdf = result_pdf[result_pdf.sale_chance_now.notna()]
    current, recommended = (
        result_pdf[name].astype(float)
        for name in ("current_price", "recommended_price")
    )
    assert (
        recommended * result_pdf.sale_chance_recommended
        >= 0.999 * current * result_pdf.sale_chance_now
    ).all()
    assert median_abs_log_error(zip(result_pdf.market_price, current)) < 0.25
    assert (current > 10 * recommended).any() and (result_pdf.rivals > 0).mean() > 0.5


def test_recommended_price_is_near_optimal_for_known_demand_curve(spark):
    # Willingness to pay is log-normal with a median of 1.5 times the base price, which differs from
    # the curve the model fits. Every tenth listing has a null price.
    base_price_expr = "100 * pow(3, n % 3)"
    parts_df, prices_df = make_synthetic_market(
        spark,
        6000,
        scraped_at="TIMESTAMP'2026-04-01'",
        product_name="string(n % 3)",
        current_price=f"if(n % 10 = 0, NULL, {base_price_expr})",
    )
    rng = np.random.default_rng(0)
    price_factors = 2 ** rng.uniform(-1, 1, 3000)
    willingness_to_pay = 1.5 * np.exp(rng.normal(0, 0.3, 3000))
    outcomes = [
        {
            "outcome_id": n,
            "ref_no": str(n),
            "final_price": round(Decimal(100 * 3 ** (n % 3) * factor), 2),
            "outcome": "sold" if factor <= max_factor else "removed",
        }
        for n, (factor, max_factor) in enumerate(
            zip(price_factors, willingness_to_pay, strict=True)
        )
    ]
    other_dfs = table(spark, "silver_similar", []), table(
        spark, "listing_outcomes", outcomes
    )
    recommendations = price_advice.recommend_prices(
        parts_df, prices_df, *other_dfs
    ).collect()

    def expected_revenue(factor):
        return factor * (
            1 - statistics.NormalDist(math.log(1.5), 0.3).cdf(math.log(factor))
        )

    max_revenue = max(map(expected_revenue, np.linspace(0.5, 2, 1000)))
    revenues = [
        expected_revenue(float(r.recommended_price) / 100 / 3 ** (int(r.ref_no) % 3))
        for r in recommendations
    ]
    assert len(revenues) == 6000 and min(
        revenues
    ) >= 0.995 * max_revenue > expected_revenue(1)


def test_recommended_price_matches_grid_search_optimum(spark):
    grid_df = spark.range(6_000, 16_000).selectExpr(
        "id / 100 AS current_price",
        "100D AS market_price",
        "0D AS own_gap",
        "explode(array(0.7D, 1D, 2D)) AS interest",
    )
    best_price_expr = F.expr("max_by(current_price, current_price * sale_chance_now)")
    result_df = price_advice.with_recommended_price(grid_df, price_advice.SaleCurve())
    recommended, grid_optima = zip(
        *sorted(result_df.groupBy("recommended_price").agg(best_price_expr).collect())
    )
    assert (
        recommended == pytest.approx(grid_optima, abs=0.01)
        and grid_optima[0] < grid_optima[1] == 100
    )
