"""Freight transit time and cost metrics by destination port and freight method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, unix_date

from listinglake.curation.normalization import with_shipping_dates
from listinglake.functions.dates import week_start
from listinglake.functions.money import currency_or_default, ratio
from listinglake.gold.reports import LANE_KEYS
from listinglake.operators.grouping import get_first_per_key
from listinglake.operators.ordered import NO_HOT_KEYS
from listinglake.operators.quantiles import compute_distribution, mean, median
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import priced
from listinglake.sources.tables import read_table, read_tables


def weekly_transit_times(shipping: DataFrame) -> DataFrame:
    """Compute mean and p90 transit days per lane and week, plus the previous week's mean."""
    quotes = with_shipping_dates(shipping).withColumn("week_start", week_start())
    group_keys = [*LANE_KEYS, "week_start"]
    # Transit times are whole days, so even the busiest lane has few distinct values per week.
    weekly_stats = (
        compute_distribution(quotes, group_keys, "transit_days", hot=NO_HOT_KEYS)
        .groupBy(group_keys)
        .agg(
            F.sum("frequency").alias("quotes"),
            F.max("value_count").alias("dated"),
            mean("transit_days").alias("avg_days"),
            expr(
                "min(if(10 * at_most >= 9 * value_count, transit_days, NULL)) AS p90_days"
            ),
        )
    )
    previous_week_window = (
        Window.partitionBy(LANE_KEYS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_avg_days", F.max("avg_days").over(previous_week_window)
    )


def landed_prices(prices: DataFrame, shipping: DataFrame) -> DataFrame:
    """Compute the landed price (item price plus freight) per listing and port.

    Uses the latest quote in the item's currency, breaking ties by lowest freight price.
    """
    item_prices = priced(prices).select(
        *SNAPSHOT_KEYS, currency_or_default(), col("current_price").alias("item_price")
    )
    quotes = shipping.filter("destination_port IS NOT NULL AND price >= 0").select(
        "id",
        *SNAPSHOT_KEYS,
        *LANE_KEYS,
        currency_or_default(),
        col("price").alias("freight_price"),
    )
    matched_quotes = quotes.join(item_prices, [*SNAPSHOT_KEYS, "currency"])
    sort_order = [desc("scraped_at"), "freight_price", "id"]
    return get_first_per_key(
        matched_quotes, ["ref_no", "destination_port"], sort_order
    ).select(
        "ref_no",
        "destination_port",
        "scraped_at",
        "freight_method",
        "currency",
        "item_price",
        "freight_price",
        expr("item_price + freight_price AS landed_price"),
        ratio("freight_price", "item_price + freight_price").alias("freight_share"),
    )


def compare_port_prices(shipping: DataFrame) -> DataFrame:
    """Compare freight prices per method and port pair across snapshots that quote both ports.

    The pairwise comparison requires a self-join. Quotes are first aggregated to one per port, so
    the pairs per snapshot are bounded by its number of ports rather than its row count.
    """
    join_keys = [*SNAPSHOT_KEYS, "freight_method"]
    min_prices = (
        shipping.dropna(subset=LANE_KEYS)
        .filter("price > 0")
        .groupBy(*join_keys, "destination_port")
        .agg(F.min("price").cast("double"))
    )
    port_pairs = (
        min_prices.toDF(*join_keys, "port_a", "price_a")
        .join(min_prices.toDF(*join_keys, "port_b", "price_b"), join_keys)
        .filter("port_a < port_b")
        .withColumn("price_ratio", expr("price_b / price_a"))
    )
    group_keys = ["freight_method", "port_a", "port_b"]
    return (
        compute_distribution(port_pairs, group_keys, "price_ratio")
        .groupBy(group_keys)
        .agg(
            F.max("value_count").alias("snapshots"),
            expr("sum(if(price_ratio > 1, frequency, 0)) AS a_cheaper"),
            expr("sum(if(price_ratio < 1, frequency, 0)) AS b_cheaper"),
            median("price_ratio").alias("median_ratio"),
        )
    )


def delivery_duration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly transit times by port and freight method."""
    return weekly_transit_times(read_table(spark, data_dir, "silver_shipping"))


def landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's landed cost at each port."""
    return landed_prices(
        *read_tables(spark, data_dir, "silver_prices", "silver_shipping")
    )


def port_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freight prices between ports for the same items and freight method."""
    return compare_port_prices(read_table(spark, data_dir, "silver_shipping"))
