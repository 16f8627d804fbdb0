"""Demand models: viewer count prediction and weekly forecasts of new listing volume."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from listinglake.functions.dates import scraped_before
from listinglake.functions.money import discount_ratio
from listinglake.ml.features import (
    FIRST_TEST_WEEK,
    NUMERIC_FEATURES,
    TRAINING_CUTOFF,
    with_model_inputs,
)
from listinglake.ml.regression import fit_regression
from listinglake.operators.grouping import prepare_skew_join_lookup, join_null_safe
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import with_prices
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_table, read_tables

TRAINING_WEEKS = 22
FORECAST_WEEKS = 4
# Prior standard deviation of a category's weekly growth rate around the market's rate.
GROWTH_PRIOR_STDDEV = 0.03
# The expected count at which a port's own category count and the market mix get equal weight.
MIX_PRIOR = 20


def estimate_viewers(
    parts: DataFrame, prices: DataFrame, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and save a viewer count model on snapshots before ``cutoff``, and score later ones."""
    offer_features = {
        "has_price": expr("if(current_price > 0, 1D, 0D)"),
        "log_price": expr("nvl(ln(current_price), 0)"),
        "has_discount": discount_ratio().isNotNull().cast("double"),
        "has_badge": expr("if(is_bargain, 1D, 0D)"),
    }
    numeric_cols = [*NUMERIC_FEATURES, *offer_features]
    examples = checkpoint(
        with_model_inputs(with_prices(parts.filter("people_viewing >= 0"), prices))
        .withColumns(offer_features)
        .select(
            *SNAPSHOT_KEYS,
            col("people_viewing").alias("actual_viewers"),
            "traits",
            *numeric_cols,
        )
    )
    train_df = examples.filter(scraped_before(cutoff))
    test_df = examples.filter(~scraped_before(cutoff))
    output_cols = [*SNAPSHOT_KEYS, "actual_viewers"]
    model = fit_regression(train_df, "log1p(actual_viewers)", numeric_cols)
    if model is None:
        return test_df.limit(0).selectExpr(*output_cols, "0D AS predicted_viewers")
    predictions = model.predict(test_df).selectExpr(
        *output_cols, "greatest(expm1(prediction), 0) AS predicted_viewers"
    )
    mae = predictions.selectExpr(
        "avg(abs(predicted_viewers - actual_viewers))"
    ).first()[0]
    model.card |= {"cutoff": cutoff, "test_mean_absolute_error": mae}
    model.save(parts.sparkSession, location)
    return predictions


def forecast_volume(parts: DataFrame, cutoff: date = FIRST_TEST_WEEK) -> DataFrame:
    """Return forecast and actual weekly new listings per category from ``cutoff`` (a Monday)."""
    first_seen = parts.groupBy("ref_no").agg(
        min_by("product_name", "scraped_at").alias("product_name"),
        F.min("scraped_at").alias("scraped_at"),
    )
    counts = _weekly_counts(
        first_seen.filter("product_name IS NOT NULL"), ["product_name"], cutoff
    )
    return _join_actuals(
        _extrapolate(counts, "product_name"), counts, ["product_name"], cutoff
    )


def forecast_regional_volume(
    shipping: DataFrame, parts: DataFrame, cutoff: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Forecast weekly listings first offered to each port, by category, from ``cutoff`` (a Monday).

    The forecast is top-down: each port's total is allocated across categories, so its rows sum to
    that total. The allocation uses the port's observed category mix, shrunk towards the market mix.
    """
    port_col = "destination_port"
    group_keys = ["destination_port", "product_name"]
    first_seen = (
        shipping.filter(f"{port_col} IS NOT NULL")
        .groupBy("ref_no", port_col)
        .agg(F.min("scraped_at").alias("scraped_at"))
        .join(parts.select(*SNAPSHOT_KEYS, "product_name"), SNAPSHOT_KEYS, "left")
    )
    counts = _weekly_counts(first_seen, group_keys, cutoff)
    history = counts.filter("week < 0")

    def sum_counts(alias: str, *keys: str) -> DataFrame:
        return prepare_skew_join_lookup(
            history.groupBy(*keys).agg(F.sum("count").alias(alias))
        )

    market_total = sum_counts("arrivals").first()[0] or 1
    port_category_totals = join_null_safe(
        sum_counts("own", *group_keys),
        sum_counts("alike", "product_name"),
        ["product_name"],
    )
    category_mix = (
        port_category_totals.join(sum_counts("local", port_col), port_col)
        .withColumn("expected", expr(f"alike / {market_total} * local"))
        .withColumn(
            "weight", expr(f"expected * (own + {MIX_PRIOR}) / (expected + {MIX_PRIOR})")
        )
    )
    forecasts = (
        category_mix.join(
            prepare_skew_join_lookup(
                category_mix.groupBy(port_col).agg(F.sum("weight").alias("weights"))
            ),
            port_col,
        )
        .join(_extrapolate(counts, port_col), port_col)
        .withColumn("forecast_listings", expr("forecast_listings * weight / weights"))
    )
    return _join_actuals(forecasts, counts, group_keys, cutoff)


def _weekly_counts(first_seen: DataFrame, keys: list[str], cutoff: date) -> DataFrame:
    """Return checkpointed counts per key and ``week``, which is 0 at ``cutoff``, negative before."""
    week = expr(f"int(floor(datediff(scraped_at, DATE'{cutoff.isoformat()}') / 7))")
    in_range = first_seen.filter(week.between(-TRAINING_WEEKS, FORECAST_WEEKS - 1))
    return checkpoint(in_range.groupBy(*keys, week.alias("week")).count())


def _extrapolate(counts: DataFrame, key: str) -> DataFrame:
    """Return ``forecast_listings`` for each ``key`` and ``week`` in the forecast horizon.

    A single key's weekly counts are too noisy to extrapolate, so a market-wide exponential trend is
    fitted first. Each key's growth rate is then shrunk towards the market rate, more strongly for
    low-volume keys.
    """
    history = counts.filter("week < 0")
    weekly_totals = dict(history.groupBy("week").sum("count").collect())
    weeks = np.arange(-TRAINING_WEEKS, 0)
    volumes = np.array([weekly_totals.get(int(week), 0) + 1.0 for week in weeks])
    market_growth = np.polyfit(weeks, np.log(volumes), 1, w=np.sqrt(volumes))[0]
    market_curve = np.exp(market_growth * weeks)
    mean_week = np.average(weeks, weights=market_curve)
    variance = np.average((weeks - mean_week) ** 2, weights=market_curve)

    growth_adjustment = f"sum(count * (week - {mean_week}D)) / (sum(count) * {variance}D + {GROWTH_PRIOR_STDDEV**-2}D)"
    trends = history.groupBy(key).agg(
        F.sum("count").alias("listings"),
        expr(f"{market_growth}D + {growth_adjustment} AS growth"),
    )
    normaliser = f"aggregate(sequence(-{TRAINING_WEEKS}, -1), 0D, (total, w) -> total + exp(growth * w))"
    horizon = trends.selectExpr(
        "*", f"explode(sequence(0, {FORECAST_WEEKS - 1})) AS week"
    )
    forecast = f"listings * exp(growth * week) / {normaliser}"
    return horizon.selectExpr(key, "week", f"{forecast} AS forecast_listings")


def _join_actuals(
    forecasts: DataFrame, counts: DataFrame, keys: list[str], cutoff: date
) -> DataFrame:
    return join_null_safe(forecasts, counts, [*keys, "week"], "left").selectExpr(
        *keys,
        f"DATE'{cutoff.isoformat()}' + 7 * week AS week_start",
        "nvl(count, 0) AS actual_listings",
        "forecast_listings",
    )


def viewer_demand_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the viewer model, and predict viewer counts from ``cutoff`` onwards."""
    parts, prices = read_tables(spark, data_dir, "silver_parts", "silver_prices")
    location = location or new_output_path(spark, "viewer-model")
    return estimate_viewers(parts, prices, location, cutoff)


def listing_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Forecast four weeks of new listings for every part category."""
    return forecast_volume(read_table(spark, data_dir, "silver_parts"), cutoff)


def regional_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Forecast four weeks of listings newly offered to each destination port, by part category."""
    shipping, parts = read_tables(spark, data_dir, "silver_shipping", "silver_parts")
    return forecast_regional_volume(shipping, parts, cutoff)
