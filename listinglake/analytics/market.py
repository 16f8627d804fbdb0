"""Marketplace inventory, supplier and trend metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lead,
    lit,
    upper,
)

from listinglake.functions.dates import month_start, scrape_date
from listinglake.functions.money import exact_mean
from listinglake.ingest.bronze import parse_bronze_records
from listinglake.operators.grouping import get_first_per_key, join_null_safe
from listinglake.operators.ordered import find_hot_keys, with_row_number
from listinglake.operators.quantiles import compute_distribution, mean, median
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import get_latest_parts, with_prices
from listinglake.sources.csv_files import publish_csv
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_table, read_tables

DRILLDOWN_COLUMNS = ["make", "model", "item_condition"]
# Maps each inventory ranking facet to the SQL expression for its value.
FACETS = {
    "make": "make",
    "model": "concat(make, ' ', model)",
    "category": "product_name",
}


def daily_activity(parts: DataFrame) -> DataFrame:
    """Compute new, removed, active and total listings and mean listing age per calendar day.

    A listing is active from its first-seen date through its last-seen date. Each listing is reduced
    to two events, so the running totals scan one row per day instead of one per listing and day.
    """
    active_ranges = parts.groupBy("ref_no").agg(
        F.min(scrape_date()).alias("born"), F.max(scrape_date()).alias("last_seen")
    )
    events = active_ranges.selectExpr(
        "born", "stack(2, born, 1L, last_seen + 1, -1L) AS (day, change)"
    )
    daily_changes = events.groupBy("day").agg(
        expr("count_if(change > 0) AS arrived"),
        expr("count_if(change < 0) AS removed"),
        expr("sum(change * unix_date(born)) AS births"),
    )
    running_window = Window.orderBy("day")
    running_totals = daily_changes.withColumns(
        {
            "active_listings": F.sum(expr("arrived - removed")).over(running_window),
            "total_listings": F.sum("arrived").over(running_window),
            "active_births": F.sum("births").over(running_window),
            "next_event": lead("day").over(running_window),
        }
    )
    daily_totals = running_totals.selectExpr(
        "*", "explode(sequence(day, next_event - 1)) AS activity_date"
    )
    total_age_sql = "unix_date(activity_date) * active_listings - active_births"
    return daily_totals.selectExpr(
        "activity_date",
        "if(activity_date = day, arrived, 0) AS new_listings",
        "if(activity_date = day, removed, 0) AS removed_listings",
        "active_listings",
        "total_listings",
        f"try_divide({total_age_sql}, active_listings) AS avg_age_days",
    )


def market_reports(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate listing volume and price statistics per make by day, week and month."""
    group_keys = ["period_kind", "period_start", "make"]

    def explode_periods(df: DataFrame) -> DataFrame:
        return df.withColumns({"make": upper("make"), "day": scrape_date()}).selectExpr(
            "*",
            "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) "
            "AS (period_kind, period_start)",
        )

    first_snapshots = parts.groupBy("ref_no").agg(
        F.min("scraped_at").alias("scraped_at")
    )
    volumes = (
        explode_periods(
            parts.join(
                first_snapshots.withColumn("is_debut", lit(True)), SNAPSHOT_KEYS, "left"
            )
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("snapshots"),
            count_distinct("ref_no").alias("listings"),
            count("is_debut").alias("new_listings"),
        )
    )
    bargain_count = count_if("is_bargain").alias("bargains")
    price_stats = (
        compute_distribution(
            explode_periods(with_prices(parts, prices)),
            group_keys,
            "current_price",
            bargain_count,
        )
        .groupBy(group_keys)
        .agg(
            F.sum("bargains").alias("bargains"),
            mean("current_price").alias("avg_price"),
            median("current_price").alias("median_price"),
        )
    )
    return join_null_safe(volumes, price_stats, group_keys)


def build_market_rollup(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up current listing counts and price statistics by make, model and condition."""
    current_listings = with_prices(get_latest_parts(parts, *DRILLDOWN_COLUMNS), prices)
    exploded = current_listings.selectExpr(
        "*", f"explode(sequence(0, {len(DRILLDOWN_COLUMNS)})) AS detail_level"
    )
    rollup_rows = exploded.selectExpr(
        "detail_level",
        *(
            f"if(detail_level > {i}, upper({c}), NULL) AS {c}"
            for i, c in enumerate(DRILLDOWN_COLUMNS)
        ),
        "current_price",
    )
    group_keys = ["detail_level", *DRILLDOWN_COLUMNS]
    return (
        compute_distribution(rollup_rows, group_keys, "current_price")
        .groupBy(group_keys)
        .agg(
            F.sum("frequency").alias("listings"),
            F.max("value_count").alias("priced"),
            mean("current_price").alias("avg_price"),
            median("current_price").alias("median_price"),
        )
    )


def rank_monthly_facets(parts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each facet's top values by monthly listing count, with share and prior-month rank."""
    stack_args = ", ".join(
        f"'{facet}', upper({value_sql})" for facet, value_sql in FACETS.items()
    )
    # Treat the market total as an extra facet so it is counted in the same pass.
    faceted = parts.withColumn("month_start", month_start()).selectExpr(
        "month_start",
        "ref_no",
        f"stack({len(FACETS) + 1}, {stack_args}, 'market', '') AS (facet, facet_value)",
    )
    group_keys = ["month_start", "facet", "facet_value"]
    counts = checkpoint(
        faceted.dropna()
        .groupBy(group_keys)
        .agg(count_distinct("ref_no").alias("listings"))
    )
    market_totals = counts.filter("facet = 'market'").selectExpr(
        "month_start", "listings AS everything"
    )
    partition_keys = ["month_start", "facet"]
    sort_order = [desc("listings"), "facet_value"]
    hot_keys = find_hot_keys(counts, partition_keys)
    ranking = with_row_number(
        counts.filter("facet <> 'market'"), partition_keys, sort_order, hot=hot_keys
    )
    previous_ranking = ranking.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "facet",
        "facet_value",
        "pos AS previous_pos",
    )
    top_values = ranking.filter(col("pos") <= top_n).join(market_totals, "month_start")
    return top_values.join(previous_ranking, group_keys, "left").selectExpr(
        "month_start",
        "facet",
        "int(pos) AS pos",
        "facet_value",
        "listings",
        "listings / everything AS market_share",
        "int(previous_pos) AS previous_pos",
    )


def yard_performance(bronze: DataFrame) -> DataFrame:
    """Stock, price, interest and rating per item location, from each listing's newest record."""
    fields = ["item_location", "price", "people_viewing_now", "shipping", "reviews"]
    records = parse_bronze_records(bronze.filter("ref_no <> ''"), fields).select(
        *SNAPSHOT_KEYS,
        "source_key",
        "item_location",
        "price.current_price",
        "price.is_bargain_price",
        "people_viewing_now",
        "shipping.destination_country",
        "reviews.average_rating",
    )
    latest_records = checkpoint(
        get_first_per_key(records, ["ref_no"], [desc("scraped_at"), "source_key"])
    )
    totals = latest_records.groupBy("item_location").agg(
        count("*").alias("listings"),
        count_if("is_bargain_price").alias("bargains"),
        count_distinct("destination_country").alias("countries"),
        exact_mean("people_viewing_now").alias("avg_viewers"),
        exact_mean("average_rating").alias("avg_rating"),
    )
    medians = (
        compute_distribution(latest_records, ["item_location"], "current_price")
        .groupBy("item_location")
        .agg(median("current_price").alias("median_price"))
    )
    metric_columns = [
        "listings",
        "bargains",
        "countries",
        "median_price",
        "avg_viewers",
        "avg_rating",
    ]
    return join_null_safe(totals, medians, ["item_location"]).select(
        "item_location", *metric_columns
    )


def marketplace_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of total, new, active and removed listings, with average listing age."""
    return daily_activity(read_table(spark, data_dir, "silver_parts"))


def periodic_market_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the daily, weekly and monthly reports per make to CSV and read them back."""
    reports = market_reports(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    return publish_csv(
        reports, location or new_output_path(spark, "reports"), "period_kind"
    )


def inventory_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current inventory by make, model and condition, with subtotals and price statistics."""
    return build_market_rollup(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )


def top_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes, vehicle models and part categories for each month."""
    return rank_monthly_facets(read_table(spark, data_dir, "silver_parts"))


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supplier yards using fields that are only available in bronze."""
    return yard_performance(read_table(spark, data_dir, "bronze_listings"))
