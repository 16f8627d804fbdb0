"""Generate price drop alerts from the price stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first
from pyspark.sql.streaming import StreamingQuery

from listinglake.functions.money import is_price_drop
from listinglake.operators.grouping import get_latest_per_key
from listinglake.operators.ordered import (
    MAX,
    PRECEDING,
    RunningAggregate,
    find_hot_keys,
    with_running_aggregates,
)
from listinglake.schemas import MONEY, STRING, TIMESTAMP, struct
from listinglake.snapshots import priced
from listinglake.sources.landing import read_landing_stream, replay_table
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_table
from listinglake.sources.versions import VersionedTable
from listinglake.streaming.runner import start_stream

LAST_PRICE_SCHEMA = struct(ref_no=STRING, scraped_at=TIMESTAMP, current_price=MONEY)
ALERT_SCHEMA = struct(
    ref_no=STRING,
    scraped_at=TIMESTAMP,
    current_price=MONEY,
    previous_at=TIMESTAMP,
    previous_price=MONEY,
)


class PriceDropMonitor:
    """Maintains each listing's last known price and the alert history under ``location``.

    Prices are stored in a table instead of Spark's per-key state, whose update function would have
    to process all of a batch's rows for a hot key (a frequently scraped listing) in a single task.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.known = VersionedTable(
            spark, f"{location}/known_prices", LAST_PRICE_SCHEMA, ["ref_no"]
        )
        self.alerts = VersionedTable(spark, f"{location}/alerts", ALERT_SCHEMA)

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the prices in ``landing_dir``, expected in ``id`` order."""
        prices_df = priced(
            read_landing_stream(self.spark, landing_dir, "silver_prices")
        )
        stream_df = prices_df.select("id", *LAST_PRICE_SCHEMA.names)
        return start_stream(stream_df, self.location, self.check, interval)

    def check(self, batch_df: DataFrame, batch_id: int) -> None:
        """Alert on drops from each listing's latest previously seen price, ignoring late rows."""
        last_prices_df = self.known.read(
            before=batch_id, among=batch_df.select("ref_no").distinct()
        )
        combined_df = batch_df.unionByName(last_prices_df, allowMissingColumns=True)
        aggregates = {
            "known": RunningAggregate(
                MAX, "struct(scraped_at, current_price)", PRECEDING
            )
        }
        hot_keys = find_hot_keys(batch_df, ["ref_no"])
        on_time_df = checkpoint(
            with_running_aggregates(
                combined_df, ["ref_no"], [asc_nulls_first("id")], aggregates, hot_keys
            )
            .filter(
                "id IS NOT NULL AND (known IS NULL OR scraped_at >= known.scraped_at)"
            )
            .selectExpr(
                *LAST_PRICE_SCHEMA.names,
                "known.scraped_at AS previous_at",
                "known.current_price AS previous_price",
            )
        )
        self.alerts.upsert(
            on_time_df.filter(is_price_drop("current_price", "previous_price")),
            batch_id,
        )
        self.known.upsert(
            get_latest_per_key(on_time_df, ["ref_no"], "scraped_at"), batch_id
        )


def stream_price_drops(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the prices, restarting for each replay batch, and return the price drop alerts."""
    monitor = PriceDropMonitor(spark, location or new_output_path(spark, "price-watch"))
    landing_dir = f"{monitor.location}/landing"
    for _ in replay_table(
        read_table(spark, data_dir, "silver_prices"), "id", landing_dir
    ):
        monitor.start(landing_dir).awaitTermination()
    return monitor.alerts.read()
