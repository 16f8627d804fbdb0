"""Parse scraped text into numbers and dates, and convert prices to USD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number, upper

from listinglake.functions import vehicles
from listinglake.functions.dates import (
    parse_delivery_days,
    parse_quote_date,
    transit_days,
)
from listinglake.functions.money import (
    DEFAULT_CURRENCY,
    currency_or_default,
    discount_ratio,
)
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import get_latest_parts
from listinglake.sources.tables import read_table, read_tables


def parse_vehicle_measures(parts: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse registration year and month, mileage and engine size, keeping ``extra_columns``."""
    return parts.select(
        *SNAPSHOT_KEYS,
        *extra_columns,
        vehicles.registration_year().alias("reg_year"),
        vehicles.registration_month().alias("reg_month"),
        vehicles.mileage_km().alias("mileage_km"),
        vehicles.engine_cc().alias("engine_cc"),
    )


def rank_model_generations(parts: DataFrame) -> DataFrame:
    """Rank the model codes of each model by their range of registration years."""
    group_columns = ["make", "model", "model_code"]
    model_codes = (
        get_latest_parts(parts, *group_columns, "reg_year_month")
        .withColumn("reg_year", vehicles.registration_year())
        .dropna(subset=group_columns)
        .filter("reg_year <= year(scraped_at)")
        .groupBy(*(upper(name).alias(name) for name in group_columns))
        .agg(
            F.min("reg_year").alias("first_year"),
            F.max("reg_year").alias("last_year"),
            count("*").alias("listings"),
        )
    )
    model_window = Window.partitionBy("make", "model").orderBy(
        "first_year", "last_year", "model_code"
    )
    generation_no = row_number().over(model_window).alias("generation_no")
    return model_codes.select(
        *group_columns, generation_no, "first_year", "last_year", "listings"
    )


def convert_prices_to_usd(
    prices: DataFrame, rates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert prices to USD at the latest rate as of the scrape date, and add the actual discount.

    Rates are forward-filled by day, which turns the as-of join into an equi-join against a small
    daily table and avoids sorting the prices. ``extra_columns`` are passed through from
    ``prices``.
    """
    valid_rates = rates.filter("usd_rate IS NOT NULL")
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = valid_rates.withColumn("next_date", next_date).selectExpr(
        "*", "explode(sequence(rate_date, nvl(next_date - 1, rate_date))) AS rate_day"
    )
    latest_rate_dates = valid_rates.groupBy("currency").agg(
        F.max("rate_date").alias("newest_date")
    )
    prices_with_rates = (
        prices.withColumn("currency", currency_or_default())
        .join(latest_rate_dates, "currency", "left")
        .withColumn("rate_day", expr("least(to_date(scraped_at), newest_date)"))
        .join(
            daily_rates.filter(col("currency") != DEFAULT_CURRENCY),
            ["currency", "rate_day"],
            "left",
        )
        .withColumn(
            "usd_rate", expr(f"if(currency = '{DEFAULT_CURRENCY}', 1.0, usd_rate)")
        )
    )
    return prices_with_rates.select(
        *SNAPSHOT_KEYS,
        *extra_columns,
        "currency",
        "rate_date",
        "usd_rate",
        expr("cast(current_price * usd_rate AS decimal(18,2)) AS current_usd"),
        expr("cast(original_price * usd_rate AS decimal(18,2)) AS original_usd"),
        discount_ratio().alias("discount_ratio"),
    )


def with_shipping_dates(shipping: DataFrame) -> DataFrame:
    """Add each quote's parsed ETD and ETA, transit days, and estimated delivery range in days."""
    min_days, max_days = parse_delivery_days("estimated_delivery")
    with_dates = shipping.withColumns(
        {"etd_date": parse_quote_date("etd"), "eta_date": parse_quote_date("eta")}
    )
    return with_dates.withColumns(
        {
            "transit_days": transit_days("etd_date", "eta_date"),
            "min_days": min_days,
            "max_days": max_days,
        }
    )


def normalize_vehicle_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each snapshot's registration date, mileage and engine size to standard units."""
    return parse_vehicle_measures(read_table(spark, data_dir, "silver_parts"))


def vehicle_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the generations of each vehicle model from the current listings."""
    return rank_model_generations(read_table(spark, data_dir, "silver_parts"))


def normalize_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every price snapshot to USD at the exchange rate in effect on its scrape date."""
    return convert_prices_to_usd(
        *read_tables(spark, data_dir, "silver_prices", "currency_rates")
    )


def normalize_shipping_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every quote's departure, arrival and delivery estimate into dates and day counts."""
    return with_shipping_dates(read_table(spark, data_dir, "silver_shipping")).select(
        "id", "ref_no", "etd_date", "eta_date", "transit_days", "min_days", "max_days"
    )
