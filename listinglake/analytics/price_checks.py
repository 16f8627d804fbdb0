"""Price anomaly checks against similar listings, the part category and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, ln, min_by

from listinglake.functions.money import ratio
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.ordered import MAX, MIN, SUM, RunningAggregate, find_hot_keys
from listinglake.operators.quantiles import compute_distribution, median, quantile
from listinglake.operators.temporal import as_of_join, with_trailing_aggregates
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.snapshots import get_current_offers, priced
from listinglake.sources.storage import checkpoint
from listinglake.sources.tables import read_table, read_tables

MIN_PEERS_FOR_FENCES = 8
IQR_MULTIPLIER = 1.5
DISCOUNT_HISTORY_DAYS = 30
# Maximum ratio of the advertised original price to the highest recent price before it is flagged.
MAX_OVERSTATEMENT_RATIO = "1.1"


def peer_benchmarks(similar: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each priced snapshot with its recommended items' prices as of the scrape time."""
    history = priced(prices).select(*SNAPSHOT_KEYS, "current_price")
    recommendations = similar.filter("similar_ref_no <> listing_ref_no").selectExpr(
        "listing_ref_no AS ref_no", "scraped_at", "similar_ref_no AS peer"
    )
    peer_history = history.selectExpr(
        "ref_no AS peer", "scraped_at", "current_price AS peer_price"
    )
    hot_peer_keys = find_hot_keys(
        recommendations.select("peer").union(peer_history.select("peer")), ["peer"]
    )
    peer_prices = as_of_join(
        recommendations.distinct(), peer_history, "peer", "scraped_at", hot_peer_keys
    )

    min_peer_ref = F.min("peer").alias("peer")
    hot_snapshot_keys = find_hot_keys(recommendations, SNAPSHOT_KEYS)
    benchmarks = (
        compute_distribution(
            peer_prices.dropna(),
            SNAPSHOT_KEYS,
            "peer_price",
            min_peer_ref,
            hot=hot_snapshot_keys,
        )
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            F.max("value_count").alias("peers"),
            median("peer_price").alias("peer_median"),
            min_by("peer", "peer_price").alias("cheapest_ref_no"),
        )
    )
    price_ratio = ratio("current_price", "peer_median").alias("price_ratio")
    return history.join(benchmarks, SNAPSHOT_KEYS).select(
        *history.columns, "peers", "peer_median", price_ratio, "cheapest_ref_no"
    )


def find_price_outliers(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return current offers whose log price is outside Tukey's fences for their category."""
    offers = checkpoint(
        get_current_offers(parts, prices, "product_name")
        .filter("product_name IS NOT NULL")
        .select(
            "ref_no",
            "product_name",
            "current_price",
            ln("current_price").alias("level"),
        )
    )
    fences = (
        compute_distribution(offers, ["product_name"], "level")
        .groupBy("product_name")
        .agg(
            F.max("value_count").alias("peers"),
            quantile("level", 0.25).alias("q1"),
            quantile("level", 0.75).alias("q3"),
        )
        .filter(f"peers >= {MIN_PEERS_FOR_FENCES}")
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS low",
            f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS high",
        )
    )
    outliers = offers.join(prepare_skew_join_lookup(fences), "product_name").filter(
        "level < low OR level > high"
    )
    return outliers.selectExpr(
        "ref_no",
        "product_name",
        "current_price",
        "if(level < low, 'low', 'high') AS side",
        "exp(low) AS low_fence",
        "exp(high) AS high_fence",
        "peers",
    )


def find_overstated_discounts(prices: DataFrame) -> DataFrame:
    """Return discounts whose advertised original price is well above the listing's recent high."""
    history = priced(prices).select(*SNAPSHOT_KEYS, "original_price", "current_price")
    aggregates = {
        "prior_high": RunningAggregate(MAX, "current_price"),
        "prior_low": RunningAggregate(MIN, "current_price"),
        "prior_snapshots": RunningAggregate(SUM, "1L"),
    }
    return (
        with_trailing_aggregates(
            history, ["ref_no"], "scraped_at", DISCOUNT_HISTORY_DAYS, aggregates
        )
        .filter(
            f"original_price > greatest(current_price, {MAX_OVERSTATEMENT_RATIO} * prior_high)"
        )
        .filter("prior_snapshots > 0")
        .select(
            *history.columns,
            "prior_high",
            "prior_snapshots",
            ratio("original_price", "prior_high").alias("overstatement"),
            expr("current_price < prior_low AS really_cheaper"),
        )
    )


def similar_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each snapshot's price against the actual prices of its recommended items."""
    return peer_benchmarks(
        *read_tables(spark, data_dir, "silver_similar", "silver_prices")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price is an outlier within their part category."""
    return find_price_outliers(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )


def suspicious_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts whose original price is inflated relative to recent price history."""
    return find_overstated_discounts(read_table(spark, data_dir, "silver_prices"))
