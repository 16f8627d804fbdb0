"""Tests for text normalization, late-arriving prices and data quality quarantine."""

from datetime import date, datetime
from decimal import Decimal

from listinglake.curation import history, normalization, quality
from listinglake.schemas import SNAPSHOT_KEYS
from listinglake.sources.tables import read_table
from listinglake.sources.versions import read_published
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    stored,
    table,
)


def test_parses_vehicle_measures(spark):
    cases = {
        ("2014/3", "84,000 km", "1,500cc"): (2014, 3, 84000, 1500),
        (" ２０１４/-", "52,500 Miles", "1.5 L"): (2014, None, 84491, 1500),
        ("2014/13", "2147483648", "0.0005l"): (None, None, None, 1),
        ("2014\n", "unknown", "1500"): (None, None, None, None),
    }
    rows = [
        dict(zip(["reg_year_month", "mileage", "engine_size"], values))
        for values in cases
    ]
    actual_df = normalization.parse_vehicle_measures(
        table(spark, "silver_parts", rows)
    ).drop(*SNAPSHOT_KEYS)
    assert actual_df.collect() == list(cases.values())


def test_parses_shipping_dates_across_year_boundaries_and_leap_days(spark):
    cases = {
        (datetime(2025, 12, 30, 23), "Dec 30", "jan 2"): (
            date(2025, 12, 30),
            date(2026, 1, 2),
            3,
        ),
        (datetime(2027, 3, 1), "Feb 29", "2027-03-05"): (
            date(2028, 2, 29),
            date(2027, 3, 5),
            None,
        ),
        (datetime(2027, 2, 28), "Feb 29", "2027-3-5"): (None, None, None),
        (datetime(2027, 2, 28), "Foo 12", "Jul  5"): (None, None, None),
    }
    rows = [dict(zip(["scraped_at", "etd", "eta"], quote)) for quote in cases]
    actual_df = normalization.with_shipping_dates(table(spark, "silver_shipping", rows))
    assert actual_df.select("etd_date", "eta_date", "transit_days").collect() == list(
        cases.values()
    )


def test_late_arriving_row_splits_price_version(spark, location):
    rows = [
        {
            "ref_no": "A",
            "scraped_at": make_timestamp(day),
            "current_price": Decimal(price),
        }
        for day, price in [(0, 7), (1, 10), (3, 10), (4, 10), (5, 12), (2, 9)]
    ]
    prices_df = table(spark, "silver_prices", rows)
    history_table = history.price_history(spark, location)
    history_table.replace(history.build_price_versions(prices_df.filter("id < 6")))
    history.merge_snapshots(history_table, prices_df, prices_df.filter("id = 6"))
    actual_df = (
        history_table.read()
        .orderBy("version_no")
        .select("current_price", "valid_to", "snapshots")
    )
    assert actual_df.collect() == [
        (7, make_timestamp(1), 1),
        (10, make_timestamp(2), 1),
        (9, make_timestamp(3), 1),
        (10, make_timestamp(5), 2),
        (12, None, 1),
    ]


def test_history_merge_is_order_independent(spark, data_dir, location):
    prices_df = read_table(spark, data_dir, "silver_prices").selectExpr(
        "*", "pmod(hash(id), 3) AS lot"
    )
    history_table = history.price_history(spark, location)
    for batch_id in (0, 1, 2, 2):
        history.merge_snapshots(
            history_table,
            prices_df.filter(f"lot <= {batch_id}"),
            prices_df.filter(f"lot = {batch_id}"),
        )
    assert_same_rows(
        history_table.read(), collect_dicts(history.build_price_versions(prices_df))
    )


def test_every_snapshot_is_either_trusted_or_quarantined(spark, data_dir, location):
    invalid_keys = {
        row[:2]
        for row in quality.quality_quarantine(spark, data_dir, location).collect()
    }
    verdicts = (
        read_published(spark, location).select(*SNAPSHOT_KEYS, "verdict").collect()
    )
    snapshot_keys = {
        (row["ref_no"], row["scraped_at"])
        for name in ("silver_parts", "silver_prices")
        for row in stored(data_dir, name)
    }
    expected = [
        (*key, "quarantined" if key in invalid_keys else "trusted")
        for key in snapshot_keys
    ]
    assert invalid_keys and sorted(map(tuple, verdicts)) == sorted(expected)
