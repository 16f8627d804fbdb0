"""Streaming daily metrics, with no watermark so that arbitrarily late rows still update them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listinglake.functions.dates import scrape_date
from listinglake.gold.reports import LANE_KEYS, shipping_cost_by_port
from listinglake.schemas import DATE, GOLD, LONG, STRING, struct
from listinglake.session import run_concurrently
from listinglake.sources.landing import read_landing_stream, replay_table
from listinglake.sources.storage import (
    checkpoint,
    checkpoint_with_metrics,
    new_output_path,
)
from listinglake.sources.tables import read_table
from listinglake.sources.versions import VersionedTable
from listinglake.streaming.runner import start_stream

DAILY_FREIGHT_SCHEMA = StructType(
    [*struct(quote_date=DATE), *GOLD["gold_shipping_cost_by_port"]]
)
LISTING_DAY_SCHEMA = struct(ref_no=STRING, activity_date=DATE)
DAILY_ACTIVITY_SCHEMA = struct(
    activity_date=DATE, snapshots=LONG, seen_listings=LONG, new_listings=LONG
)


class DailyFreightMetrics:
    """Maintains the quote count and price range per day, port and method under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        key_cols = ["quote_date", *LANE_KEYS]
        self.report = VersionedTable(
            spark, f"{location}/report", DAILY_FREIGHT_SCHEMA, key_cols
        )

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the shipping quotes in ``landing_dir``.

        Spark's state store holds one running aggregate per day and lane. Each micro-batch emits
        the updated totals of the affected groups, so the upsert is idempotent.
        """
        quotes_df = read_landing_stream(self.spark, landing_dir, "silver_shipping")
        totals_df = shipping_cost_by_port(
            quotes_df.withColumn("quote_date", scrape_date()), "quote_date"
        )
        return start_stream(
            totals_df,
            self.location,
            lambda batch_df, _: self.report.upsert(batch_df),
            interval,
        )


class DailyActivityMetrics:
    """Maintains daily counts of snapshots, distinct listings and new listings under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.report = VersionedTable(spark, f"{location}/report", DAILY_ACTIVITY_SCHEMA)
        self.sightings = VersionedTable(
            spark, f"{location}/sightings", LISTING_DAY_SCHEMA
        )
        self.debuts = VersionedTable(
            spark, f"{location}/debuts", LISTING_DAY_SCHEMA, ["ref_no"]
        )

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the snapshots in ``landing_dir``."""
        parts_df = read_landing_stream(self.spark, landing_dir, "silver_parts")
        listing_days_df = parts_df.select(
            "ref_no", scrape_date().alias("activity_date")
        )
        return start_stream(listing_days_df, self.location, self.update, interval)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's deltas to the daily counts.

        If late data gives a listing an earlier first-seen date, its new-listing count moves from
        the previous date to the earlier one.
        """
        counts_df, batch_metrics = checkpoint_with_metrics(
            batch_df.groupBy(LISTING_DAY_SCHEMA.names).count(),
            days=collect_set("activity_date"),
        )
        in_batch_dates = col("activity_date").isin(batch_metrics["days"])
        existing_listing_days_df = self.sightings.read(before=batch_id).filter(
            in_batch_dates
        )
        new_listing_days_df = counts_df.join(
            existing_listing_days_df, LISTING_DAY_SCHEMA.names, "left_anti"
        )

        batch_first_seen_df = counts_df.groupBy("ref_no").agg(
            F.min("activity_date").alias("activity_date")
        )
        existing_first_seen_df = self.debuts.read(
            before=batch_id, among=batch_first_seen_df.select("ref_no")
        )
        first_seen_updates_df = checkpoint(
            batch_first_seen_df.join(
                existing_first_seen_df.toDF("ref_no", "former_date"), "ref_no", "left"
            ).filter("former_date IS NULL OR activity_date < former_date")
        )
        report_df = (
            self.report.read(before=batch_id)
            .union(counts_df.selectExpr("activity_date", "count", "0", "0"))
            .union(new_listing_days_df.selectExpr("activity_date", "0", "1", "0"))
            .union(first_seen_updates_df.selectExpr("activity_date", "0", "0", "1"))
            .union(
                first_seen_updates_df.dropna().selectExpr("former_date", "0", "0", "-1")
            )
            .groupBy("activity_date")
            .agg(*(F.sum(name).alias(name) for name in DAILY_ACTIVITY_SCHEMA.names[1:]))
        )
        writes = [
            lambda: self.sightings.upsert(new_listing_days_df, batch_id),
            lambda: self.debuts.upsert(first_seen_updates_df, batch_id),
            lambda: self.report.replace(report_df, batch_id),
        ]
        run_concurrently(self.spark, lambda write: write(), writes)


def stream_shipping_costs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the quotes, restarting for each replay batch, and return the daily freight report."""
    metrics = DailyFreightMetrics(
        spark, location or new_output_path(spark, "freight-figures")
    )
    landing_dir = f"{metrics.location}/landing"
    for _ in replay_table(
        read_table(spark, data_dir, "silver_shipping"), "id", landing_dir
    ):
        metrics.start(landing_dir).awaitTermination()
    return metrics.report.read()


def stream_market_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the snapshots, restarting for each replay batch, and return the daily counts."""
    metrics = DailyActivityMetrics(
        spark, location or new_output_path(spark, "activity-figures")
    )
    landing_dir = f"{metrics.location}/landing"
    for _ in replay_table(
        read_table(spark, data_dir, "silver_parts"), "id", landing_dir
    ):
        metrics.start(landing_dir).awaitTermination()
    return metrics.report.read()
