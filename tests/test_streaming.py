"""Tests for streaming restarts, crash recovery, batch replay and out-of-order data."""

import json
import time
from collections import Counter
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from listinglake.gold.reports import refresh_stale_gold
from listinglake.ingest.extraction import screen_pages
from listinglake.plans import loads as batch_loads
from listinglake.plans.run_log import read_run_log
from listinglake.sources.landing import BATCH_BYTES_SETTING
from listinglake.sources.storage import get_shared_dir
from listinglake.sources.warehouse import Warehouse
from listinglake.streaming import loads
from listinglake.streaming.figures import (
    DailyActivityMetrics,
    DailyFreightMetrics,
    stream_shipping_costs,
)
from listinglake.streaming.live_catalog import LiveCatalog
from listinglake.streaming.price_watch import PriceDropMonitor
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    stored,
    table,
    drop_columns,
)
from tests.support.plain_warehouse import (
    ReferenceWarehouse,
    round_to_cents,
    page_records,
    parse_payload,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to a table's landing directory and returns its path."""

    def write_to_landing(table_name, *rows):
        table(spark, table_name, rows).write.parquet(
            str(tmp_path / table_name), mode="append"
        )
        return str(tmp_path / table_name)

    return write_to_landing


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that fails a stream right after a given method runs, then restarts it."""

    def crash_and_restart(target, method_name, start_query):
        original_method = getattr(target, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target, method_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def make_snapshot(ref_no, day, price=None, **extra_fields):
    return {
        "ref_no": ref_no,
        "scraped_at": make_timestamp(day),
        "current_price": price and Decimal(price),
        **extra_fields,
    }


def test_stream_feed_load_matches_reference_implementation(spark, data_dir, location):
    reference = ReferenceWarehouse()
    feed = sorted(stored(data_dir, "listing_feed"), key=lambda row: row["record_id"])
    records = [parse_payload(row["payload"]) for row in feed]
    reference.append(filter(None, records))
    reference.promote(reference.bronze)
    bronze_counts = Counter(
        (record["ref_no"], record["scraped_at"]) for record in reference.bronze.values()
    )
    expected = []
    for row in drop_columns(reference.contents(), "url", "make"):
        count = bronze_counts[row["ref_no"], row["scraped_at"]]
        expected.append(
            row
            | dict.fromkeys(list(row)[2:] if count > 1 else [])
            | {"bronze_rows": count}
        )
    assert_same_rows(loads.stream_feed_load(spark, data_dir, location), expected)

    warehouse = Warehouse(spark, location)
    assert warehouse.quarantined("rejected_payloads").count() == records.count(None)
    assert warehouse.read("gold_daily_price_summary").count() == len(expected)
    inserted_counts = [
        batch["metrics"]["bronze_listings"]
        for batch in collect_dicts(read_run_log(warehouse))
    ]
    assert len(inserted_counts) > 1 and sum(inserted_counts) == len(reference.bronze)


def test_stream_page_load_matches_reference_implementation(spark, tiny_dir):
    reference = ReferenceWarehouse()
    reference.append(page_records(stored(tiny_dir, "detail_pages")))
    reference.promote(reference.bronze)
    expected = [
        (
            ref_no,
            scraped_at,
            scraped_at.date(),
            round_to_cents(price["current_price"]),
            round_to_cents(price["original_price"]),
        )
        + (price["you_save_percent"], price["is_bargain_price"])
        for (ref_no, scraped_at), record in reference.snapshots.items()
        for price in [record["price"]]
    ]
    assert sorted(
        map(tuple, loads.stream_page_load(spark, tiny_dir).collect())
    ) == sorted(expected)


def test_load_recovers_from_crash_and_handles_duplicate_and_late_records(
    spark, land, crash_after
):
    def make_feed_row(record_id, day, *images):
        record = {
            "url": "u",
            "ref_no": "A",
            "scraped_at": make_timestamp(day).isoformat(),
            "images": images,
        }
        return {"record_id": record_id, "payload": json.dumps(record)}

    warehouse = Warehouse(spark)
    source = "listing_feed"
    warehouse.create_tables()
    landing_dir = land(source, make_feed_row(1, 0, "a", "a"), {"record_id": 2})
    start_query = partial(loads.start_load, warehouse, source, landing_dir)
    crash_after(batch_loads, "append_bronze", lambda: start_query(interval=None))

    land(source, make_feed_row(3, 0, "resent"), make_feed_row(4, -365, "late"))
    query = start_query()
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    assert query.isActive
    query.stop()
    assert sorted(
        row.image_url for row in warehouse.read("silver_images").collect()
    ) == [
        "a",
        "a",
        "late",
    ]
    assert warehouse.quarantined("rejected_payloads").count() == 1
    assert warehouse.read("gold_daily_price_summary").count() == 2


def test_backlog_loads_in_micro_batches_and_quarantines_unparsable_pages(
    spark, tmp_path, setting
):
    setting(BATCH_BYTES_SETTING, "1")
    warehouse = Warehouse(spark)
    landing_dir = str(tmp_path)
    shared_dir = Path(get_shared_dir(spark))
    warehouse.create_tables()
    html = '<input name="data[parts_list][1][ref_no]" value="A">'
    valid_df = table(
        spark,
        "detail_pages",
        [{"url": "good", "scraped_at": make_timestamp(), "html": html}],
    )
    # Deliberately append invalid UTF-8 so that the parser cannot decode the page.
    invalid_df = valid_df.withColumns(
        {"url": lit("bad"), "html": expr("html || string(x'ff')")}
    )
    assert screen_pages(warehouse, valid_df.union(invalid_df)).records.count() == 1

    staged_paths = set(shared_dir.glob("staged-*"))
    for batch_df in (
        invalid_df.withColumn("url", lit("streamed")).union(valid_df),
        valid_df,
    ):
        batch_df.coalesce(1).write.parquet(landing_dir, mode="append")
    loads.catch_up(warehouse, "detail_pages", landing_dir)
    rejected_df = warehouse.quarantined("rejected_pages").filter(
        "reason LIKE '%cannot be parsed%'"
    )
    assert sorted(row.url for row in rejected_df.collect()) == ["bad", "streamed"]
    batches = collect_dicts(read_run_log(warehouse))
    assert sorted(batch["metrics"]["silver_parts"] for batch in batches) == [0, 1]
    assert set(shared_dir.glob("staged-*")) == staged_paths


def test_only_reports_whose_inputs_changed_are_refreshed(spark):
    warehouse = Warehouse(spark)
    table_name = "silver_prices"
    warehouse.create_tables()
    assert (
        len(refresh_stale_gold(warehouse)) == 4 and refresh_stale_gold(warehouse) == {}
    )
    warehouse.history(table_name).append(
        table(spark, table_name, [make_snapshot("A", 0, 5)]).drop("id"), []
    )
    assert refresh_stale_gold(warehouse) == {"gold_daily_price_summary": 1}


def test_live_catalog_joins_out_of_order_parts_and_prices(
    spark, location, land, crash_after
):
    live_catalog = LiveCatalog(spark, location)
    landing_dirs = (
        land(
            "silver_parts",
            make_snapshot("price later", 2),
            make_snapshot("price first", 1),
            make_snapshot("no price", 1),
        ),
        land(
            "silver_prices",
            make_snapshot("price first", 5, 50),
            make_snapshot("no price", 1, 7),
            make_snapshot("orphan", 1, 1),
        ),
    )
    crash_after(
        live_catalog.catalog, "upsert", lambda: live_catalog.start(*landing_dirs)
    )
    land(
        "silver_parts",
        make_snapshot("price later", 1, title="stale"),
        make_snapshot("no price", 2),
    )
    land("silver_prices", make_snapshot("price later", 1, 10))
    crash_after(
        live_catalog.waiting, "replace", lambda: live_catalog.start(*landing_dirs)
    )
    land("silver_parts", make_snapshot("price first", 5))
    land("silver_prices", make_snapshot("price later", 2, 20))
    live_catalog.start(*landing_dirs).awaitTermination()
    catalog_df = live_catalog.catalog.read().select(
        "ref_no", "scraped_at", "title", "has_price_row", "current_price"
    )
    assert sorted(catalog_df.collect()) == [
        ("no price", make_timestamp(2), None, False, None),
        ("price first", make_timestamp(5), None, True, 50),
        ("price later", make_timestamp(2), None, True, 20),
    ]
    assert [row.ref_no for row in live_catalog.waiting.read().collect()] == ["orphan"]


def test_late_quote_updates_daily_metrics_exactly_once(
    spark, location, land, crash_after
):
    metrics = DailyFreightMetrics(spark, location)
    quotes = [
        {"scraped_at": make_timestamp(day), "price": Decimal(p)}
        for day, p in [(0, 10), (400, 1), (0, 20)]
    ]
    metrics.start(land("silver_shipping", *quotes[:2])).awaitTermination()
    landing_dir = land("silver_shipping", quotes[2], {"scraped_at": make_timestamp()})
    crash_after(metrics.report, "upsert", lambda: metrics.start(landing_dir))
    daily_df = (
        metrics.report.read().orderBy("quote_date").select("option_count", "avg_price")
    )
    assert daily_df.collect() == [(3, 15.0), (1, 1.0)]


def test_backfill_is_idempotent(spark, tiny_dir, location):
    first_run_rows = collect_dicts(stream_shipping_costs(spark, tiny_dir, location))
    assert_same_rows(stream_shipping_costs(spark, tiny_dir, location), first_run_rows)


def test_late_snapshot_updates_first_seen_date_exactly_once(
    spark, location, land, crash_after
):
    metrics = DailyActivityMetrics(spark, location)
    metrics.start(
        land("silver_parts", make_snapshot("A", 5), make_snapshot("B", 5))
    ).awaitTermination()
    landing_dir = land(
        "silver_parts", make_snapshot("A", 5.5), make_snapshot("A", -300)
    )
    crash_after(metrics.debuts, "upsert", lambda: metrics.start(landing_dir))
    assert sorted(metrics.report.read().collect()) == [
        (make_timestamp(-300).date(), 1, 1, 1),
        (make_timestamp(5).date(), 3, 2, 1),
    ]


def test_price_drop_alerts_exactly_once_using_state_from_before_restart(
    spark, location, land, crash_after
):
    monitor = PriceDropMonitor(spark, location)
    monitor.start(
        land("silver_prices", make_snapshot("A", 5, 100, id=1))
    ).awaitTermination()
    late = make_snapshot("A", 1, 10, id=2)
    unpriced = make_snapshot("A", 6, id=3)
    price_drop = make_snapshot("A", 7, 95, id=4)
    landing_dir = land(
        "silver_prices",
        late,
        unpriced,
        price_drop,
        make_snapshot("A", 8, "90.26", id=5),
    )
    crash_after(monitor.known, "upsert", lambda: monitor.start(landing_dir))
    assert monitor.alerts.read().collect() == [
        ("A", make_timestamp(7), 95, make_timestamp(5), 100)
    ]
