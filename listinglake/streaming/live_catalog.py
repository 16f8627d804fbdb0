"""Maintain the live catalog from separate, unsynchronized attribute and price streams.

A stream-stream join would need unbounded state, because either side can be arbitrarily late.
Instead, the state is the catalog itself plus the few pending prices that are newer than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from listinglake.operators.grouping import prepare_skew_join_lookup, get_latest_per_key
from listinglake.schemas import (
    BOOLEAN,
    INT,
    MONEY,
    SNAPSHOT_KEYS,
    STRING,
    TIMESTAMP,
    struct,
)
from listinglake.sources.landing import read_landing_stream, replay_table
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import VersionedTable
from listinglake.streaming.runner import start_stream

ATTRIBUTES_SCHEMA = struct(
    ref_no=STRING, scraped_at=TIMESTAMP, title=STRING, make=STRING, people_viewing=INT
)
PRICE_SCHEMA = struct(
    ref_no=STRING,
    scraped_at=TIMESTAMP,
    has_price_row=BOOLEAN,
    current_price=MONEY,
    is_bargain=BOOLEAN,
)
CATALOG_SCHEMA = struct(
    **{field.name: field.dataType for field in [*ATTRIBUTES_SCHEMA, *PRICE_SCHEMA]}
)


class LiveCatalog:
    """Maintains one row per listing under ``location``: the latest snapshot and its price."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.catalog = VersionedTable(
            spark, f"{location}/catalog", CATALOG_SCHEMA, ["ref_no"]
        )
        self.waiting = VersionedTable(spark, f"{location}/waiting_prices", PRICE_SCHEMA)

    def start(
        self, parts_dir: str, prices_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the attribute and price landing directories."""
        parts_df = read_landing_stream(self.spark, parts_dir, "silver_parts").select(
            ATTRIBUTES_SCHEMA.names
        )
        prices_df = read_landing_stream(self.spark, prices_dir, "silver_prices")
        flagged_prices_df = prices_df.withColumn("has_price_row", lit(True)).select(
            PRICE_SCHEMA.names
        )
        combined_df = parts_df.unionByName(flagged_prices_df, allowMissingColumns=True)
        return start_stream(combined_df, self.location, self.merge, interval)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the listings affected by a micro-batch of attribute and price rows."""
        existing_df = self.catalog.read(
            before=batch_id, among=batch_df.select("ref_no").distinct()
        )
        attributes_df = batch_df.filter("has_price_row IS NULL").unionByName(
            existing_df
        )
        prices_df = (
            batch_df.unionByName(existing_df)
            .filter("has_price_row")
            .select(PRICE_SCHEMA.names)
            .union(self.waiting.read(before=batch_id))
            .dropDuplicates(SNAPSHOT_KEYS)
        )
        latest_df = get_latest_per_key(
            attributes_df.select(ATTRIBUTES_SCHEMA.names), ["ref_no"], "scraped_at"
        )
        merged_df = latest_df.join(prices_df, SNAPSHOT_KEYS, "left").fillna(
            {"has_price_row": False}
        )
        self.catalog.upsert(merged_df, batch_id)

        latest_timestamps_df = prepare_skew_join_lookup(
            latest_df.selectExpr("ref_no", "scraped_at AS shown_at")
        )
        pending_prices_df = prices_df.join(
            latest_timestamps_df, "ref_no", "left"
        ).filter("nvl(scraped_at > shown_at, true)")
        self.waiting.replace(pending_prices_df, batch_id)


def stream_catalog_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream attributes and prices at different rates, with restarts, and return the catalog."""
    live_catalog = LiveCatalog(
        spark, location or new_output_path(spark, "live-catalog")
    )
    parts_df, prices_df = read_tables(spark, data_dir, "silver_parts", "silver_prices")
    landing_dirs = [
        f"{live_catalog.location}/landing/{name}" for name in ("parts", "prices")
    ]
    price_batches = replay_table(prices_df, "id", landing_dirs[1], deliveries=2)
    for _ in replay_table(parts_df, "id", landing_dirs[0], deliveries=3):
        next(price_batches, None)
        live_catalog.start(*landing_dirs).awaitTermination()
    return live_catalog.catalog.read()
