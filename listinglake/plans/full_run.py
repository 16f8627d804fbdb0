"""End-to-end pipeline from landed JSON to a star schema of trusted, normalised snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from listinglake.curation.normalization import (
    convert_prices_to_usd,
    parse_vehicle_measures,
    with_shipping_dates,
)
from listinglake.curation.quality import validate_snapshots, write_validated_snapshots
from listinglake.functions.dates import month_start
from listinglake.functions.money import exact_mean
from listinglake.gold.star import build_star_tables, write_star
from listinglake.ingest.records import screen_payloads
from listinglake.operators.quantiles import compute_distribution, median
from listinglake.plans.loads import load_elt
from listinglake.plans.run_log import logged
from listinglake.schemas import SILVER, SNAPSHOT_KEYS
from listinglake.sources.storage import staging_scope
from listinglake.sources.tables import read_tables, spread
from listinglake.sources.warehouse import Warehouse

COUNT_COLUMNS = [
    "trusted_snapshots",
    "quarantined_snapshots",
    "listings",
    "priced_snapshots",
    "quotes",
]


def load_feed_to_star_schema(
    warehouse: Warehouse, feed: DataFrame, rates: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load a feed, validate all of silver, and return the star schema and quarantined snapshots.

    Both are written as new versions under the warehouse's ``quality`` and ``star`` directories,
    so the job is safe to rerun.
    """
    with logged(warehouse, "full run") as metrics, staging_scope():
        metrics |= load_elt(warehouse, screen_payloads(warehouse, feed))
        validated = validate_snapshots(
            warehouse.read("silver_parts"), warehouse.read("silver_prices")
        )
        validation_results = write_validated_snapshots(
            validated, f"{warehouse.location}/quality"
        )
        trusted = validation_results.filter("verdict = 'trusted'")
        tables = build_trusted_star_schema(
            trusted, warehouse.read("silver_shipping"), rates
        )
        star_tables = write_star(tables, f"{warehouse.location}/star")
    return star_tables, validation_results.filter("verdict = 'quarantined'")


def build_trusted_star_schema(
    trusted: DataFrame, shipping: DataFrame, rates: DataFrame
) -> dict[str, DataFrame]:
    """Build a star schema from trusted snapshots, with facts in USD, kilometres and parsed dates."""
    part_columns, price_columns = (
        [
            name
            for name in SILVER[table].names
            if name not in (*SNAPSHOT_KEYS, "currency")
        ]
        for table in ("silver_parts", "silver_prices")
    )
    return build_star_tables(
        parse_vehicle_measures(
            trusted.withColumnRenamed("parts_id", "id"), *part_columns
        ),
        convert_prices_to_usd(
            trusted.withColumnRenamed("price_id", "id"), rates, *price_columns
        ),
        with_shipping_dates(shipping.join(trusted, SNAPSHOT_KEYS, "left_semi")),
    )


def compute_monthly_metrics(
    star_tables: Mapping[str, DataFrame], quarantined: DataFrame
) -> DataFrame:
    """Return monthly snapshot counts by verdict, plus trusted price, mileage and shipping metrics."""

    def group_by_month(df: DataFrame) -> GroupedData:
        return df.groupBy(month_start().alias("month_start"))

    prices = star_tables["fact_price"].withColumn("month_start", month_start())
    aggregates = [
        group_by_month(star_tables["fact_listing"]).agg(
            count("*").alias("trusted_snapshots"),
            count_distinct("ref_no").alias("listings"),
            exact_mean("mileage_km").alias("avg_mileage_km"),
        ),
        group_by_month(quarantined).agg(count("*").alias("quarantined_snapshots")),
        compute_distribution(prices, ["month_start"], "current_usd")
        .groupBy("month_start")
        .agg(
            F.max("value_count").alias("priced_snapshots"),
            median("current_usd").alias("median_usd"),
        ),
        group_by_month(star_tables["fact_shipping"]).agg(
            count("*").alias("quotes"),
            exact_mean("transit_days").alias("avg_transit_days"),
        ),
    ]
    monthly_metrics = reduce(
        lambda left, right: left.join(right, "month_start", "full"), aggregates
    )
    return monthly_metrics.fillna(0, COUNT_COLUMNS).select(
        "month_start",
        *COUNT_COLUMNS[:-1],
        "median_usd",
        "avg_mileage_km",
        "quotes",
        "avg_transit_days",
    )


def full_warehouse_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the feed through every layer of a warehouse copy and return the monthly metrics."""
    feed, rates = read_tables(spark, data_dir, "listing_feed", "currency_rates")
    warehouse = Warehouse.copy_of(spark, data_dir, location=location)
    return compute_monthly_metrics(
        *load_feed_to_star_schema(warehouse, spread(feed), rates)
    )
