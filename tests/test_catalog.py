"""Tests for catalog requests, the detail view and their underlying tables."""

import random
from dataclasses import replace
from decimal import Decimal

import pytest

from listinglake.catalog import current, detail, saved_searches, search
from listinglake.catalog.search import CatalogRequest
from listinglake.schemas import SILVER, STRING, get_listing_key_column, struct
from listinglake.sources.literals import create_literal_df
from listinglake.sources.tables import read_table, read_tables
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    get_physical_plan,
    stored,
    table,
)
from tests.support.plans import executed_plans


@pytest.fixture(scope="module")
def shop(spark):
    """Build listings a to d, scraped in that order; b has a null price and d has no price row."""
    parts = [
        {
            "ref_no": "a",
            "make": "KORVANE",
            "title": "Left Lamp 50%",
            "people_viewing": 2,
        },
        {"ref_no": "b", "make": "Évrano", "title": "Right Lamp", "people_viewing": 9},
        {"ref_no": "c", "make": "korvane", "title": "Door", "model": "Van"},
        {"ref_no": "d", "item_condition": "Used", "people_viewing": 2},
    ]
    prices = [
        {"ref_no": "a", "current_price": Decimal("49.99"), "currency": ""},
        {"ref_no": "b", "original_price": Decimal(5)},
        {"ref_no": "c", "current_price": Decimal(0)},
    ]
    images = [{"ref_no": "a", "image_url": name} for name in ("z.jpg", "a.jpg")]
    return [
        table(
            spark,
            name,
            [
                row | {"scraped_at": make_timestamp("abcd".index(row["ref_no"]))}
                for row in rows
            ],
        )
        for name, rows in zip(
            ["silver_parts", "silver_prices", "silver_images"], [parts, prices, images]
        )
    ]


def query_catalog(tables, request):
    [page] = collect_dicts(search.search_page(*tables, request))
    return page | {"refs": "".join(item["ref_no"] for item in page["items"])}


@pytest.mark.parametrize(
    ("arguments", "refs"),
    [
        ({}, "dcba"),
        ({"sort": "bogus", "make": ""}, "dcba"),
        ({"sort": "oldest"}, "abcd"),
        ({"sort": "price_asc"}, "cabd"),
        ({"sort": "price_desc"}, "acbd"),
        ({"sort": "views"}, "badc"),
        ({"make": "k_rv", "model": "va\\n"}, "c"),
        ({"make": "éVR"}, "b"),
        ({"category": "lamp", "subcategory": "\\%"}, "a"),
        ({"item_condition": "USED"}, "d"),
        ({"min_price": 0}, "ca"),
        ({"min_price": 49.99, "max_price": 49.99}, "a"),
        ({"min_price": 9, "max_price": 1}, ""),
        ({"min_price": 49.985, "max_price": 49.995}, "a"),
        ({"min_price": 49.9901}, ""),
        ({"max_price": 49.9899}, "c"),
        ({"max_price": float("inf")}, "ca"),
        ({"min_price": float("inf")}, ""),
    ],
)
def test_filters_and_sorts(shop, arguments, refs):
    page = query_catalog(shop, CatalogRequest(**arguments))
    assert (page["refs"], page["total"], page["pages"]) == (
        refs,
        len(refs),
        min(len(refs), 1),
    )


@pytest.mark.parametrize("depth", [0, search.TOP_K_DEPTH])
def test_pagination_is_contiguous_and_reports_total_past_last_page(
    shop, monkeypatch, depth
):
    monkeypatch.setattr(search, "TOP_K_DEPTH", depth)
    request = CatalogRequest(sort="oldest", page_size=3)
    pages = [query_catalog(shop, replace(request, page=page)) for page in (1, 2, 3)]
    assert [(p["refs"], p["total"], p["pages"]) for p in pages] == [
        (r, 4, 2) for r in ("abc", "d", "")
    ]
    priced, unpriced, _ = pages[0]["items"]
    assert (priced["image"], priced["price"]["currency"], unpriced["price"]) == (
        "z.jpg",
        "$",
        None,
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"page": 0},
        {"page_size": 0},
        {"page_size": 101},
        {"min_price": -1},
        {"max_price": float("nan")},
    ],
)
def test_rejects_invalid_requests(arguments):
    with pytest.raises(ValueError):
        CatalogRequest(**arguments)


def test_detail_lists_are_complete_and_ordered_across_pages(spark, tiny_dir):
    silver = {name: read_table(spark, tiny_dir, name) for name in SILVER}
    top_ref = (
        silver["silver_reviews"]
        .groupBy("ref_no")
        .count()
        .orderBy("count")
        .tail(1)[0]
        .ref_no
    )
    refs_df = create_literal_df(
        spark, [(top_ref,), (top_ref,), ("unknown",)], struct(ref_no=STRING)
    )
    pages = collect_dicts(
        detail.build_detail_view(silver, refs_df, page_size=4).orderBy("list_page")
    )
    assert {page["ref_no"] for page in pages} == {top_ref} and len(pages) > 1
    assert [page["list_page"] for page in pages if page["listing"]] == [0]
    for name, source in detail.LIST_TABLES.items():
        key_col = get_listing_key_column(source)
        df = detail.add_list_positions(source, silver[source]).filter(
            f"{key_col} = '{top_ref}'"
        )
        expected = collect_dicts(df.orderBy("pos").drop(key_col, "pos"))
        assert [entry for page in pages for entry in page[name]] == expected
        assert max(len(page[name]) for page in pages) <= 4


@pytest.mark.parametrize(
    "job", [search.catalog_count, search.catalog_sort, search.catalog_search_page]
)
def test_price_filters_are_pushed_down(spark, tiny_dir, job):
    with executed_plans(spark) as plans:
        job(
            spark, tiny_dir, CatalogRequest(min_price=19.991, max_price=49.995)
        ).collect()
    assert "GreaterThanOrEqual(current_price,20.00)" in plans.text
    assert "LessThanOrEqual(current_price,49.99)" in plans.text


def test_ref_filter_is_pushed_down_to_all_six_scans(spark, tiny_dir, capsys):
    silver = {name: read_table(spark, tiny_dir, name) for name in SILVER}
    for refs in (
        ["PA000000001"],
        create_literal_df(spark, [("PA000000001",)], struct(ref_no=STRING)),
    ):
        detail_df = detail.build_detail_view(silver, refs)
        pushed_filters = [
            line
            for line in get_physical_plan(detail_df, capsys).splitlines()
            if "PushedFilters" in line
        ]
        assert len(pushed_filters) == 6 and all(
            "ref_no,PA000000001)" in line for line in pushed_filters
        )
        assert {row.ref_no for row in detail_df.collect()} == {"PA000000001"}
    assert detail.build_detail_view(silver, []).isEmpty()


def test_merge_bronze_is_idempotent(spark, data_dir, location):
    merged_rows = collect_dicts(
        current.current_catalog_upsert(spark, data_dir, location)
    )
    catalog = current.get_catalog_table(spark, location)
    current.merge_bronze(catalog, read_table(spark, data_dir, "bronze_listings"))
    assert_same_rows(catalog.read(), merged_rows)


def test_outbox_deduplicates_alerts(spark, tiny_dir, location):
    tables = read_tables(
        spark, tiny_dir, "saved_searches", "silver_parts", "silver_prices"
    )
    alerts_df = saved_searches.build_price_drop_alerts(*tables)
    assert (
        saved_searches.append_new_alerts(
            alerts_df.filter("drop_percent < 10"), location
        ).count()
        > 0
    )
    saved_searches.append_new_alerts(alerts_df, location)
    assert_same_rows(
        saved_searches.append_new_alerts(alerts_df, location), collect_dicts(alerts_df)
    )
