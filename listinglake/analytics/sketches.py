"""Approximate dashboard metrics from fixed-size, mergeable sketches with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    upper,
    xxhash64,
)

from listinglake.functions.dates import month_start, scrape_date, week_start
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_table, read_tables
from listinglake.sources.versions import publish

# 2**14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (5, 25, 50, 75, 95, 99)
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
MAX_ITEMS_TRACKED = 10_000
MIN_REPORTED_SHARE = 0.0015


def daily_port_sketches(shipping: DataFrame) -> DataFrame:
    """Compute the quote count and a HyperLogLog sketch of listings per port and scrape date."""
    # Hash ref_no first, because the sketch ignores empty strings.
    listings_sketch = hll_sketch_agg(xxhash64("ref_no"), HLL_PRECISION)
    return shipping.groupBy("destination_port", scrape_date().alias("day")).agg(
        count("*").alias("quotes"), listings_sketch.alias("listings")
    )


def estimate_listings_per_period(sketches: DataFrame) -> DataFrame:
    """Count quotes and estimate distinct listings per port by week, by month and overall."""
    period_sketches = sketches.selectExpr(
        "*",
        "stack(3, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', date(NULL)) "
        "AS (period_kind, period_start)",
    )
    return period_sketches.groupBy(
        "destination_port", "period_kind", "period_start"
    ).agg(
        F.sum("quotes").alias("quotes"),
        hll_sketch_estimate(hll_union_agg("listings")).alias("approx_listings"),
    )


def monthly_price_percentiles(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute approximate monthly price percentiles per make and across all makes."""
    offers = parts.join(
        prices.filter("current_price IS NOT NULL"), SNAPSHOT_KEYS
    ).select(
        month_start().alias("month_start"), upper("make").alias("make"), "current_price"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    grouped = offers.groupingSets(
        [["month_start", "make"], ["month_start"]], "month_start", "make"
    )
    summaries = grouped.agg(
        grouping("make").cast("boolean").alias("all_makes"),
        count("*").alias("snapshots"),
        percentile_approx("current_price", probabilities, QUANTILE_ACCURACY).alias(
            "prices"
        ),
    )
    percentile_prices = explode(map_from_arrays(lit(list(PERCENTILES)), "prices"))
    return summaries.select(
        "*", percentile_prices.alias("percent_point", "price")
    ).select("month_start", "all_makes", "make", "percent_point", "snapshots", "price")


def find_frequent_recommendations(similar: DataFrame) -> DataFrame:
    """Return items estimated to make up at least ``MIN_REPORTED_SHARE`` of a week's recommendations."""
    # Request twice as many items as can reach the threshold, to allow for overestimated counts.
    top_k = int(2 / MIN_REPORTED_SHARE)
    weekly_top_items = (
        similar.filter("similar_ref_no IS NOT NULL")
        .groupBy(week_start().alias("week_start"))
        .agg(
            count("*").alias("slots"),
            expr(
                f"approx_top_k(similar_ref_no, {top_k}, {MAX_ITEMS_TRACKED}) AS leaders"
            ),
        )
    )
    item_counts = weekly_top_items.selectExpr(
        "week_start", "inline(leaders) AS (similar_ref_no, approx_count)", "slots"
    )
    return item_counts.filter(f"approx_count >= {MIN_REPORTED_SHARE} * slots")


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish daily sketches per port and merge them to estimate distinct listings per period."""
    sketches = daily_port_sketches(read_table(spark, data_dir, "silver_shipping"))
    return estimate_listings_per_period(
        publish(sketches, location or new_output_path(spark, "sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly price percentiles per make and for the whole market."""
    return monthly_price_percentiles(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )


def approx_most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most frequently recommended items, with approximate counts."""
    return find_frequent_recommendations(read_table(spark, data_dir, "silver_similar"))
