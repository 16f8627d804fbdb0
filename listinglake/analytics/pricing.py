"""Price trends by listing and by part category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    ln,
    max_by,
    min_by,
    stddev,
    struct,
)

from listinglake.functions.dates import month_start, scrape_date
from listinglake.functions.money import ratio
from listinglake.functions.vehicles import leading_year, vehicle_age
from listinglake.operators.ordered import (
    MAX,
    RunningAggregate,
    find_hot_keys,
    previous_row,
    with_running_aggregates,
)
from listinglake.operators.quantiles import compute_distribution, mean, median
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import get_current_offers, priced
from listinglake.sources.tables import read_table, read_tables

TREND_DAYS = 28


def closing_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price row per listing and day, with the snapshot count and price range."""
    closing_columns = [
        "scraped_at",
        "current_price",
        "original_price",
        "you_save_percent",
        "is_bargain",
    ]
    return (
        prices.groupBy("ref_no", scrape_date().alias("scrape_date"))
        .agg(
            max_by(struct(closing_columns), "scraped_at").alias("closing"),
            count("*").alias("snapshots"),
            F.min("current_price").alias("low_price"),
            F.max("current_price").alias("high_price"),
        )
        .select(
            "ref_no", "scrape_date", "closing.*", "snapshots", "low_price", "high_price"
        )
    )


def discount_bands(prices: DataFrame) -> DataFrame:
    """Count snapshots per month and 10-point band of computed discount; -1 means no discount."""
    band_index_sql = "((original_price - current_price) * 10) div original_price"
    band = expr(
        f"int(if(original_price > current_price, 10 * ({band_index_sql}), -1)) AS band"
    )
    band_counts = (
        priced(prices)
        .groupBy(month_start().alias("month_start"), band)
        .agg(
            count("*").alias("snapshots"),
            count_distinct("ref_no").alias("listings"),
            count_if("is_bargain").alias("bargains"),
        )
    )
    monthly_total = F.sum("snapshots").over(Window.partitionBy("month_start"))
    return band_counts.withColumn("month_share", col("snapshots") / monthly_total)


def volatility(prices: DataFrame) -> DataFrame:
    """Compute price change counts, volatility and maximum drawdown per listing.

    Listings with fewer than two valid prices are excluded.
    """
    aggregates = {
        "before": previous_row("current_price"),
        "peak": RunningAggregate(MAX, "current_price"),
    }
    history = priced(prices).select(*SNAPSHOT_KEYS, "current_price")
    return (
        with_running_aggregates(
            history,
            ["ref_no"],
            ["scraped_at"],
            aggregates,
            find_hot_keys(history, ["ref_no"]),
        )
        .groupBy("ref_no")
        .agg(
            count("*").alias("observations"),
            min_by("current_price", "scraped_at").alias("first_price"),
            max_by("current_price", "scraped_at").alias("last_price"),
            expr("count_if(current_price > before.current_price) AS rises"),
            expr("count_if(current_price < before.current_price) AS drops"),
            stddev(ln(ratio("current_price", "before.current_price"))).alias(
                "volatility"
            ),
            F.max(ratio("peak - current_price", "peak")).alias("max_drawdown"),
        )
        .filter("observations >= 2")
    )


def rolling_trends(
    parts: DataFrame, prices: DataFrame, window_days: int = TREND_DAYS
) -> DataFrame:
    """Compute the mean and median price per category over the trailing ``window_days``.

    Each listing is counted once: its daily closing price is forward-filled until its next price or
    until it falls out of the period. The window processes at most one row per listing and day.
    """
    listing_keys = ["product_name", "ref_no"]
    daily_prices = (
        parts.filter("product_name IS NOT NULL")
        .join(priced(prices), SNAPSHOT_KEYS)
        .groupBy(*listing_keys, scrape_date().alias("day"))
        .agg(max_by("current_price", "scraped_at").alias("price"))
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy(listing_keys).orderBy("day")),
        )
    )
    filled_prices = daily_prices.selectExpr(
        "*",
        f"explode(sequence(day, least(next_day, day + {window_days}) - 1)) AS trend_date",
    )
    group_keys = ["product_name", "trend_date"]
    return (
        compute_distribution(
            filled_prices,
            group_keys,
            "price",
            expr("any(trend_date = day) AS seen_that_day"),
        )
        .groupBy(group_keys)
        .agg(
            F.max("value_count").alias("listings"),
            mean("price").alias("avg_price"),
            median("price").alias("median_price"),
            bool_or("seen_that_day").alias("seen_that_day"),
        )
        .filter("seen_that_day")
        .drop("seen_that_day")
    )


def fit_depreciation(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Fit a linear regression of log price on vehicle age to each category's current offers."""
    return (
        get_current_offers(parts, prices, "product_name", "reg_year_month")
        .withColumn("age", vehicle_age(leading_year()))
        .dropna(subset=["product_name", "age"])
        .groupBy("product_name")
        .agg(
            count("*").alias("listings"),
            avg("age").alias("avg_age"),
            expr("exp(regr_intercept(ln(current_price), age)) AS price_when_new"),
            expr("exp(regr_slope(ln(current_price), age)) AS yearly_retention"),
            expr("min(age) < max(age) AS ages_differ"),
        )
        .filter("ages_differ")
        .drop("ages_differ")
    )


def daily_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily closing price and price range."""
    return closing_prices(read_table(spark, data_dir, "silver_prices"))


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly discount distribution, with counts of snapshots flagged as bargains."""
    return discount_bands(read_table(spark, data_dir, "silver_prices"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and magnitude of price changes for each listing."""
    return volatility(read_table(spark, data_dir, "silver_prices"))


def rolling_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 28-day average and median price for each part category."""
    return rolling_trends(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )


def depreciation_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each part category's depreciation rate by vehicle age."""
    return fit_depreciation(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
