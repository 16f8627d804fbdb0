"""The four materialized gold reports, fully recomputed from silver on each refresh."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc

from listinglake.functions.dates import scrape_date
from listinglake.functions.money import exact_mean, price_aggregates
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.schemas import GOLD, SILVER
from listinglake.session import run_concurrently
from listinglake.sources.tables import read_table, read_tables
from listinglake.sources.warehouse import Warehouse

LANE_KEYS = ["destination_port", "freight_method"]


def daily_price_summary(prices: DataFrame) -> DataFrame:
    """Return every price snapshot with its scrape date, without aggregating."""
    dated_df = prices.withColumn("scrape_date", scrape_date())
    return dated_df.select(GOLD["gold_daily_price_summary"].names)


def shipping_cost_by_port(shipping: DataFrame, *periods: str) -> DataFrame:
    """Aggregate quote counts and price statistics by port, method and any ``periods`` columns."""
    return shipping.groupBy(*periods, *LANE_KEYS).agg(
        count("*").alias("option_count"), *price_aggregates()
    )


def shipping_summary(shipping: DataFrame) -> DataFrame:
    """Aggregate distinct port and method counts and price statistics per listing with quotes."""
    return shipping.groupBy("ref_no").agg(
        count_distinct("destination_port").alias("port_count"),
        count_distinct("freight_method").alias("method_count"),
        *price_aggregates(),
    )


def parts_summary(parts: DataFrame, images: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each distinct set of part attributes to its listing's image and review statistics.

    All three tables are aggregated or deduplicated first to avoid join fan-out.
    """
    attribute_cols = [
        name for name in GOLD["gold_parts_summary"].names if name in parts.columns
    ]
    image_counts_df = images.groupBy("ref_no").agg(count("*").alias("image_count"))
    review_stats_df = reviews.groupBy("ref_no").agg(
        count("*").alias("review_count"), exact_mean("rating").alias("avg_rating")
    )
    totals_df = prepare_skew_join_lookup(
        image_counts_df.join(review_stats_df, "ref_no", "full")
    )
    summary_df = (
        parts.select(attribute_cols).distinct().join(totals_df, "ref_no", "left")
    )
    return summary_df.fillna(0, ["image_count", "review_count"])


# Maps each report to its transformation and silver input tables.
REPORTS = {
    "gold_daily_price_summary": (daily_price_summary, ["silver_prices"]),
    "gold_shipping_cost_by_port": (shipping_cost_by_port, ["silver_shipping"]),
    "gold_parts_summary": (
        parts_summary,
        ["silver_parts", "silver_images", "silver_reviews"],
    ),
    "gold_shipping_summary": (shipping_summary, ["silver_shipping"]),
}
# The column summed as a quick checksum to detect changes in each report.
CHECKED_COLUMNS = {
    "gold_daily_price_summary": "current_price",
    "gold_shipping_cost_by_port": "option_count",
    "gold_parts_summary": "image_count",
    "gold_shipping_summary": "port_count",
}


def refresh_gold(
    warehouse: Warehouse, reports: Iterable[str] = tuple(REPORTS)
) -> dict[str, int]:
    """Overwrite the named reports and return their row counts. A failed report is unchanged."""
    reports = list(reports)
    if unknown := [name for name in reports if name not in REPORTS]:
        raise ValueError(f"Unknown reports {unknown}; choose from {list(REPORTS)}.")

    def refresh_report(name: str) -> int:
        transform, input_tables = REPORTS[name]
        return warehouse.report(name).replace(
            transform(*map(warehouse.read, input_tables))
        )

    return run_concurrently(warehouse.spark, refresh_report, reports)


def refresh_stale_gold(warehouse: Warehouse) -> dict[str, int]:
    """Refresh only the reports whose silver inputs have changed since the last call.

    Input versions are recorded after the refresh, so an interrupted refresh is retried next time.
    """
    versions = run_concurrently(
        warehouse.spark, lambda t: warehouse.history(t).version(), SILVER
    )
    input_versions = {
        name: " ".join(map(versions.get, tables))
        for name, (_, tables) in REPORTS.items()
    }
    markers = {
        name: warehouse.report(name).versions.folder / "_inputs" for name in REPORTS
    }
    stale_reports = [
        n
        for n, marker in markers.items()
        if not marker.exists() or marker.read_text() != input_versions[n]
    ]
    row_counts = refresh_gold(warehouse, stale_reports)
    for name in stale_reports:
        markers[name].create(input_versions[name], overwrite=True)
    return row_counts


def gold_daily_price_summary(
    spark: SparkSession, data_dir: str, newest_first: bool = False
) -> DataFrame:
    """Build the price report; ``newest_first`` sorts by date descending, then by listing."""
    report_df = daily_price_summary(read_table(spark, data_dir, "silver_prices"))
    return (
        report_df.orderBy(desc("scrape_date"), "ref_no", "scraped_at")
        if newest_first
        else report_df
    )


def gold_shipping_cost_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping costs by destination port and freight method."""
    return shipping_cost_by_port(read_table(spark, data_dir, "silver_shipping"))


def gold_shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping options and costs per listing."""
    return shipping_summary(read_table(spark, data_dir, "silver_shipping"))


def gold_parts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's attributes with its image count, review count and average rating."""
    return parts_summary(
        *read_tables(spark, data_dir, "silver_parts", "silver_images", "silver_reviews")
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the four reports, refresh them again, and return their row counts and checksums."""
    input_tables = {table for _, tables in REPORTS.values() for table in tables}
    warehouse = Warehouse.copy_of(spark, data_dir, input_tables, location)
    refresh_gold(warehouse)
    refresh_gold(warehouse)
    checksum_dfs = (
        warehouse.read(name).selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS row_count",
            f"cast(coalesce(sum({column}), 0) AS decimal(22,2)) AS check_sum",
        )
        for name, column in CHECKED_COLUMNS.items()
    )
    return reduce(DataFrame.union, checksum_dfs)
