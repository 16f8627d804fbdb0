"""Streaming ingestion of records and pages from landing directories into the warehouse.

There is no watermark, because arbitrarily late records are accepted. The tables serve as the state:
each micro-batch is deduplicated against the stored rows for its scrape dates, so replays are
idempotent. Silver is loaded from the rows stored in bronze, so a record that is resent with
different content adds no rows either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from listinglake.gold.reports import refresh_stale_gold
from listinglake.ingest.batches import Batch
from listinglake.ingest.bronze import BRONZE_TABLE
from listinglake.ingest.extraction import screen_pages
from listinglake.ingest.records import screen_payloads
from listinglake.plans.loads import (
    CHILD_COUNT_COLUMNS,
    load_elt,
    with_snapshot_contents,
)
from listinglake.plans.run_log import logged
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.sources.landing import read_landing_stream, replay_table
from listinglake.sources.tables import read_table, spread
from listinglake.sources.warehouse import Warehouse
from listinglake.streaming.runner import SCRAPE_INTERVAL, start_stream

# Maps each source to the function that parses it into listing records and quarantines invalid rows.
RECORD_SOURCES: dict[str, Callable[[Warehouse, DataFrame], Batch]] = {
    "listing_feed": screen_payloads,
    "detail_pages": screen_pages,
}


def start_load(
    warehouse: Warehouse,
    source: str,
    landing: str,
    interval: str | None = SCRAPE_INTERVAL,
) -> StreamingQuery:
    """Start loading ``source`` rows from ``landing``. If ``interval`` is set, also refresh gold."""
    parse_records = RECORD_SOURCES[source]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with logged(warehouse, f"{source} batch {batch_id}") as row_counts:
            row_counts |= load_elt(
                warehouse, parse_records(warehouse, spread(batch_df))
            )
            if interval:
                row_counts |= refresh_stale_gold(warehouse)

    stream_df = read_landing_stream(warehouse.spark, landing, source)
    return start_stream(
        stream_df, f"{warehouse.location}/streams/{source}", load_batch, interval
    )


def catch_up(
    warehouse: Warehouse, source: str, landing: str, refresh: bool = True
) -> None:
    """Load all files that arrived since the last run, then optionally refresh gold once."""
    start_load(warehouse, source, landing, interval=None).awaitTermination()
    if refresh:
        refresh_stale_gold(warehouse)


def _backfill(warehouse: Warehouse, data_dir: str, source: str, order_by: str) -> None:
    landing_dir = f"{warehouse.location}/landing/{source}"
    for _ in replay_table(
        read_table(warehouse.spark, data_dir, source), order_by, landing_dir
    ):
        catch_up(warehouse, source, landing_dir, refresh=False)
    refresh_stale_gold(warehouse)


def stream_feed_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the feed into a new warehouse and return its snapshots.

    The query restarts for each replay batch. Content columns are null for snapshots received under
    multiple URLs, because the stored values depend on arrival order.
    """
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    _backfill(warehouse, data_dir, "listing_feed", "record_id")
    bronze_counts_df = (
        warehouse.read(BRONZE_TABLE)
        .groupBy(SNAPSHOT_KEYS)
        .agg(count("*").alias("bronze_rows"))
    )
    snapshots_df = (
        warehouse.read("silver_parts")
        .select(*SNAPSHOT_KEYS, "title")
        .join(bronze_counts_df, SNAPSHOT_KEYS)
    )
    content_cols = ["title", "current_price", *CHILD_COUNT_COLUMNS.values()]
    return with_snapshot_contents(warehouse, snapshots_df).selectExpr(
        *SNAPSHOT_KEYS,
        "bronze_rows",
        *(f"if(bronze_rows = 1, {c}, NULL) AS {c}" for c in content_cols),
    )


def stream_page_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the pages into a new warehouse and return its daily price summary.

    The query restarts for each replay batch.
    """
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    _backfill(warehouse, data_dir, "detail_pages", "scraped_at")
    return warehouse.read("gold_daily_price_summary").select(
        *SNAPSHOT_KEYS,
        "scrape_date",
        "current_price",
        "original_price",
        "you_save_percent",
        "is_bargain",
    )
