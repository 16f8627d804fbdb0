"""Tests for validation of landed JSON. The malformed payloads here are synthetic test data."""

import json
from datetime import datetime

from listinglake.ingest import records
from listinglake.sources.tables import read_table
from listinglake.sources.warehouse import Warehouse
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    select_columns,
    stored,
    table,
)
from tests.support.plain_warehouse import parse_payload


def payload(**fields):
    return json.dumps({"url": "u", "scraped_at": "2026-07-16T08:00:00", **fields})


def check(spark, payloads):
    rows = [
        {"record_id": record_id, "payload": raw_json}
        for record_id, raw_json in enumerate(payloads)
    ]
    validated_df = records.validate(table(spark, "listing_feed", rows))
    return collect_dicts(
        validated_df.orderBy("record_id").select("payload", "reason", "record.*")
    )


def test_feed_validation_matches_reference_validator(spark, data_dir):
    expected = [
        {"record_id": row["record_id"], **record}
        for row in stored(data_dir, "listing_feed")
        if (record := parse_payload(row["payload"]))
    ]
    validated_df = records.validate(read_table(spark, data_dir, "listing_feed"))
    assert_same_rows(
        validated_df.filter("reason IS NULL").select("record_id", "record.*"), expected
    )


def test_invalid_payloads_are_quarantined_unchanged_and_idempotently(
    spark, data_dir, location
):
    records.validate_listings(spark, data_dir, location)
    results = collect_dicts(records.validate_listings(spark, data_dir, location))
    invalid_rows = [
        row
        for row in stored(data_dir, "listing_feed")
        if not parse_payload(row["payload"])
    ]
    quarantined_df = (
        Warehouse(spark, location)
        .quarantined("rejected_payloads")
        .filter("reason <> ''")
    )
    assert_same_rows(
        quarantined_df.drop("reason"),
        select_columns(invalid_rows, "record_id", "payload"),
    )
    rejected_rows = [row for row in results if not row["is_valid"]]
    assert len(rejected_rows) == len(invalid_rows)
    assert all(list(row.values())[3:] == [None] * 8 for row in rejected_rows)


def test_rejects_malformed_json_and_schema_violations(spark):
    payloads = [
        *(None, "", "null", "7", '"text"', "{}", f"[{payload()}]", payload()[:-1]),
        *(payload() + suffix for suffix in (" x", "{}", ",{}", "]", ",0]")),
        *(payload(url=url) for url in (None, 7, ["u"])),
        *(
            payload(scraped_at=timestamp)
            for timestamp in (
                None,
                1752652800,
                "2026-07-16",
                "2026-02-30T00:00:00",
                "yesterday",
            )
        ),
        *(
            payload(scraped_at=f"2026-07-16T{time}")
            for time in ("24:00:00", "08:00:60", "8:00")
        ),
        *(
            payload(people_viewing_now=n)
            for n in (7.5, "7.5", "many", "", True, 2**31, [], "7d")
        ),
        *(
            payload(price={"current_price": n})
            for n in ("1,250", "NaN", "1e999", False, {})
        ),
        *(payload(price={"is_bargain_price": flag}) for flag in (None, 2, "maybe")),
        *(payload(price=price) for price in (None, [], "{}", {"currency": None})),
        *(
            payload(images=images)
            for images in (None, "a.jpg", '["a"]', [None], [1], {})
        ),
        *(payload(specifications=specs) for specs in (None, [], {"a": 1}, {"a": {}})),
        payload(scraped_at="0001-01-01T00:00:00+05:00"),
        payload(shipping={"options": [None]}),
        payload(similar_items=[{"name": 5}]),
        payload(reviews={"reviews_scraped": None}),
        payload(reviews={"reviews": [{}, {"rating": "five"}]}),
    ]
    results = check(spark, payloads)
    assert [row["payload"] for row in results if not row["reason"] or row["url"]] == []
    assert results[-1]["reason"] == "reviews.reviews[].rating is not a whole number"


def test_rejection_reasons_distinguish_invalid_list_from_invalid_element(spark):
    invalid_values = [
        {},
        [{}, 7],
        [None],
        [[]],
        [{"price": "dear"}, 7],
        [{"currency": None}],
    ]
    results = check(spark, [payload(similar_items=items) for items in invalid_values])
    assert [row["reason"] for row in results] == [
        "similar_items is not a list",
        *["similar_items[] is not an object"] * 3,
        "similar_items[].price is not a number",
        "similar_items[].currency is null",
    ]


def test_coerces_types_and_applies_defaults(spark):
    payloads = [
        payload(unknown={"kept": False}, reviews=None, ref_no=None),
        payload(
            people_viewing_now="12.0",
            price={"you_save_percent": 7.0, "current_price": "1.5"},
        ),
        payload(
            people_viewing_now=-(2**31),
            price={"original_price": 1e22, "current_price": 1.005},
        ),
        *(
            payload(price={"is_bargain_price": flag})
            for flag in (0, 1, "YES", "off", "T", "0")
        ),
        *(
            payload(scraped_at=f"2026-07-16{time}")
            for time in (
                " 08:00",
                "T08:00Z",
                "T08:00:00.12",
                "T08:00:00+09:00",
                "T08:00:00-0130",
            )
        ),
        payload(specifications={"a.b": "-", "c": "--", "": "", "d": None}),
        payload(
            shipping={"options": [{}]}, similar_items=[{}], reviews={"reviews": [{}]}
        ),
        payload(ref_no="first")[:-1] + ', "ref_no": "last", "URL": 5}',
    ]
    results = check(spark, payloads)
    assert results == [
        {"payload": raw_json, "reason": None, **parse_payload(raw_json)}
        for raw_json in payloads
    ]
    assert results[0]["scraped_at"] == datetime(2026, 7, 16, 8)
    assert (
        results[0]["price"]["currency"] == "$"
        and results[1]["people_viewing_now"] == 12
    )
