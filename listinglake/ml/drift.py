"""Month-over-month drift detection for model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from listinglake.functions.dates import month_start
from listinglake.operators.ordered import (
    SUM,
    WHOLE_KEY,
    RunningAggregate,
    with_running_aggregates,
)
from listinglake.sources.tables import read_tables

# The Kolmogorov-Smirnov test's critical value at the 5% level.
KS_CRITICAL_VALUE = 1.358


def extract_monitored_values(
    parts: DataFrame, prices: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Unpivot the monitored features to ``(scraped_at, feature_name, value)``, dropping nulls."""
    return (
        prices.selectExpr(
            "scraped_at",
            "stack(2, 'current_price', double(current_price), "
            "'you_save_percent', double(you_save_percent)) AS (feature_name, value)",
        )
        .union(
            parts.selectExpr("scraped_at", "'people_viewing'", "double(people_viewing)")
        )
        .union(shipping.selectExpr("scraped_at", "'shipping_price'", "double(price)"))
        .dropna()
    )


def compute_monthly_drift(values: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic between consecutive months.

    Each month's value counts are also assigned to the next month, so that one scan in value order
    computes both empirical CDFs.
    """
    counts = values.groupBy(
        "feature_name", month_start().alias("month"), "value"
    ).count()
    group_keys = ["feature_name", "month_start"]
    paired_counts = (
        counts.selectExpr(
            "feature_name",
            "value",
            "stack(2, month, count, 0L, add_months(month, 1), 0L, count) "
            "AS (month_start, now, past)",
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    aggregates = {
        "now_so_far": RunningAggregate(SUM, "now"),
        "past_so_far": RunningAggregate(SUM, "past"),
        "value_count": RunningAggregate(SUM, "now", WHOLE_KEY),
        "previous_count": RunningAggregate(SUM, "past", WHOLE_KEY),
    }
    cdf_diff = expr("abs(now_so_far / value_count - past_so_far / previous_count)")
    threshold = f"{KS_CRITICAL_VALUE}D * sqrt(1 / value_count + 1 / previous_count)"
    return (
        with_running_aggregates(paired_counts, group_keys, ["value"], aggregates)
        .filter("value_count > 0 AND previous_count > 0")
        .groupBy(*group_keys, "value_count", "previous_count")
        .agg(F.max(cdf_diff).alias("ks_distance"))
        .withColumn("drifted", expr(f"ks_distance > {threshold}"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prices, discounts, viewer counts and shipping prices for month-over-month drift."""
    silver_tables = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_shipping"
    )
    return compute_monthly_drift(extract_monitored_values(*silver_tables))
