"""Listing detail view: the latest attributes and price, plus four lists built from full history.

The lists are unbounded for frequently scraped listings, so they are never collected into a single
array. Their rows are numbered by a skew-safe scan and stored in pages of ``LIST_PAGE_SIZE`` entries.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    size,
    struct,
)

from listinglake.catalog.search import SUMMARY_ATTRIBUTES, displayed_price
from listinglake.functions.money import currency_or_default
from listinglake.operators.joins import build_key_selector
from listinglake.operators.ordered import (
    MAX,
    SUM,
    RunningAggregate,
    find_hot_keys,
    with_row_number,
    with_running_aggregates,
)
from listinglake.schemas import MONEY, SILVER, SNAPSHOT_KEYS, get_listing_key_column
from listinglake.snapshots import get_latest_parts, with_prices
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_table, read_tables
from listinglake.sources.versions import publish

# Listing references, as a collection of strings or a DataFrame with a ``ref_no`` column.
Listings = Collection[str] | DataFrame

LIST_PAGE_SIZE = 1_000
# A DataFrame with at most this many references is collected and pushed down as a scan filter.
MAX_LOOKUP_REFS = 1_000
DETAIL_ATTRIBUTES = [
    "url",
    *SUMMARY_ATTRIBUTES,
    "transmission",
    "genuine_parts_no",
    "description",
]
# Source silver table and count column for each list in the view.
LIST_TABLES = {
    "images": "silver_images",
    "shipping_options": "silver_shipping",
    "similar_items": "silver_similar",
    "reviews": "silver_reviews",
}
LIST_COUNT_COLUMNS = dict(
    zip(LIST_TABLES, ["image_count", "shipping_count", "similar_count", "review_count"])
)
# Sort offers by ascending price and reviews by descending date string, falling back to load order.
LIST_SORT_ORDER = {"price": asc_nulls_last, "review_date": desc_nulls_last, "id": asc}


def add_list_positions(table: str, df: DataFrame) -> DataFrame:
    """Return a child table's display columns with a zero-based position within each listing."""
    listing_key = get_listing_key_column(table)
    numbered = with_row_number(
        df,
        [listing_key],
        _list_order(df),
        start=0,
        hot=find_hot_keys(df, [listing_key]),
    )
    return numbered.select(listing_key, "pos", *_display_columns(table))


def get_latest_listing_state(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each listing's latest attributes and ``price``, with no fallback to older prices."""
    latest_snapshots = with_prices(get_latest_parts(parts, *DETAIL_ATTRIBUTES), prices)
    return latest_snapshots.select(
        *SNAPSHOT_KEYS, *DETAIL_ATTRIBUTES, displayed_price()
    )


def build_detail_view(
    silver_tables: Mapping[str, DataFrame],
    refs: Listings | None = None,
    page_size: int = LIST_PAGE_SIZE,
) -> DataFrame:
    """Build the view with one row per listing and ``list_page``, optionally filtered to ``refs``.

    Page 0 holds the ``listing`` struct and the first ``page_size`` entries of each list; further
    pages exist only for longer lists. A ``ref_no`` missing from silver_parts produces no rows. The
    five inputs are unioned rather than joined, so each row is shuffled only once.
    """
    tables = {
        name: df.withColumnRenamed("listing_ref_no", "ref_no")
        for name, df in silver_tables.items()
    }
    if refs is not None:
        filter_by_refs = _make_ref_filter(refs)
        tables = {name: filter_by_refs(df) for name, df in tables.items()}
    latest_state = get_latest_listing_state(
        tables["silver_parts"], tables["silver_prices"]
    )
    headers = latest_state.select(
        "ref_no", struct(latest_state.columns[1:]).alias("listing")
    )
    entries = _union_all(
        [
            _build_list_entries(name, tables[table])
            for name, table in LIST_TABLES.items()
        ]
    )

    aggregates = {
        f"{name}_so_far": RunningAggregate(SUM, f"if(list = '{name}', 1, 0)")
        for name in LIST_TABLES
    }
    aggregates["has_head"] = RunningAggregate(MAX, "list IS NULL")
    sort_order = [asc_nulls_first("list"), *_list_order(entries)]
    hot_keys = find_hot_keys(entries, ["ref_no"])
    position_cases = " ".join(
        f"WHEN '{name}' THEN {name}_so_far - 1" for name in LIST_TABLES
    )

    def collect_sorted_entries(list_name: str) -> Column:
        entry_sql = f"if(list = '{list_name}', struct(pos, {list_name} AS entry), NULL)"
        return expr(f"sort_array(collect_list({entry_sql})).entry AS {list_name}")

    return (
        with_running_aggregates(
            _union_all([headers, entries]), ["ref_no"], sort_order, aggregates, hot_keys
        )
        .filter("has_head")
        .withColumn("pos", expr(f"CASE list {position_cases} ELSE 0 END"))
        .groupBy("ref_no", expr(f"pos div {page_size} AS list_page"))
        .agg(
            expr("any_value(listing, true) AS listing"),
            *map(collect_sorted_entries, LIST_TABLES),
        )
        .withColumns(
            {
                count_column: size(name)
                for name, count_column in LIST_COUNT_COLUMNS.items()
            }
        )
    )


def summarize_detail_view(view: DataFrame) -> DataFrame:
    """Flatten the view to one row per listing, with its first image and the size of each list."""
    list_counts = view.groupBy("ref_no").agg(
        *(F.sum(name).alias(name) for name in LIST_COUNT_COLUMNS.values())
    )
    first_pages = view.filter("list_page = 0").selectExpr(
        "ref_no", "listing.*", "get(images.image_url, 0) AS image", "listing.price.*"
    )
    return first_pages.drop("price").join(list_counts, "ref_no")


def _make_ref_filter(refs: Listings) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the listings in ``refs``.

    Files are sorted by listing, so predicate pushdown lets the scan skip nearly all rows.
    """
    if isinstance(refs, DataFrame):
        ref_rows = refs.select("ref_no").take(MAX_LOOKUP_REFS + 1)
        if len(ref_rows) > MAX_LOOKUP_REFS:
            return build_key_selector(refs.select("ref_no").distinct())
        refs = [row.ref_no for row in ref_rows]
    return lambda df: df.filter(col("ref_no").isin(*refs))


def _list_order(df: DataFrame) -> list[Column]:
    return [
        sort_fn(name) for name, sort_fn in LIST_SORT_ORDER.items() if name in df.columns
    ]


def _display_columns(table: str) -> list[Column | str]:
    """Return a child table's display columns, casting amounts to double and filling in defaults."""
    if table == "silver_images":
        return ["scraped_at", "image_url"]
    fields = [
        f
        for f in SILVER[table]
        if f.name not in ("id", get_listing_key_column(table), "scraped_at")
    ]
    money_columns = [field.name for field in fields if field.dataType == MONEY]
    column_overrides = {
        "currency": currency_or_default(),
        "verified_buyer": expr("nvl(verified_buyer, false) AS verified_buyer"),
        **{name: expr(f"double({name}) AS {name}") for name in money_columns},
    }
    return [column_overrides.get(field.name, field.name) for field in fields]


def _build_list_entries(list_name: str, df: DataFrame) -> DataFrame:
    sort_columns = [column for column in LIST_SORT_ORDER if column in df.columns]
    entry = struct(_display_columns(LIST_TABLES[list_name])).alias(list_name)
    return df.select("ref_no", lit(list_name).alias("list"), *sort_columns, entry)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def listing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's images, numbered in load order."""
    return add_list_positions(
        "silver_images", read_table(spark, data_dir, "silver_images")
    )


def listing_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's freight quotes, numbered by ascending price."""
    return add_list_positions(
        "silver_shipping", read_table(spark, data_dir, "silver_shipping")
    )


def listing_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's recommended items, numbered by ascending price."""
    return add_list_positions(
        "silver_similar", read_table(spark, data_dir, "silver_similar")
    )


def listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's reviews, numbered in detail view order."""
    return add_list_positions(
        "silver_reviews", read_table(spark, data_dir, "silver_reviews")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing with its latest attributes and price."""
    latest_state = get_latest_listing_state(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices")
    )
    return latest_state.select("*", "price.*").drop("price")


def listing_detail(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    refs: Listings | None = None,
) -> DataFrame:
    """Publish the detail view for all listings, or only ``refs``, and return its summary."""
    view = build_detail_view(
        {name: read_table(spark, data_dir, name) for name in SILVER}, refs
    )
    return summarize_detail_view(
        publish(view, location or new_output_path(spark, "details"))
    )
