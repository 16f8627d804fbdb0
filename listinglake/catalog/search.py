"""Catalog search: filter, sort, count and paginate snapshots, and format them for display."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    like,
    lit,
    lower,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from listinglake.functions.money import currency_or_default
from listinglake.functions.text import contains_pattern
from listinglake.operators.ordered import with_row_number
from listinglake.schemas import MONEY, PRICE, SNAPSHOT_KEYS
from listinglake.snapshots import with_prices
from listinglake.sources.storage import stage_with_metrics
from listinglake.sources.tables import read_tables

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
# Pages that end beyond this position use distributed row numbering instead of a top-k query.
TOP_K_DEPTH = 10_000
MAX_AMOUNT = 9_999_999_999.99

# Maps each text filter to the column it searches.
TEXT_FILTERS = {
    "make": "make",
    "model": "model",
    "item_condition": "item_condition",
    "category": "title",
    "subcategory": "title",
}
# Maps each sort option to SQL for an ascending integer key. Unknown options use the default.
SORT_KEYS = {
    "price_asc": "bigint(current_price * 100)",
    "price_desc": "-bigint(current_price * 100)",
    "newest": "-unix_micros(scraped_at)",
    "oldest": "unix_micros(scraped_at)",
    "views": "-bigint(people_viewing)",
}
DEFAULT_SORT = "newest"
NULLS_LAST = 2**63 - 1
SORT_COLUMNS = ["sort_key", *SNAPSHOT_KEYS]

SUMMARY_ATTRIBUTES = [
    "title",
    "make",
    "model",
    "item_condition",
    "product_name",
    "model_code",
    "reg_year_month",
    "mileage",
    "engine_model",
    "engine_size",
    "fuel",
    "drive",
    "people_viewing",
]
DISPLAY_PRICE_SCHEMA = StructType(
    [field for field in PRICE if field.name != "discount_price"]
)


@dataclass(frozen=True)
class CatalogRequest:
    """A search request. Null or empty text filters are ignored; price bounds are inclusive."""

    make: str | None = None
    model: str | None = None
    item_condition: str | None = None
    category: str | None = None
    subcategory: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    sort: str | None = DEFAULT_SORT
    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE

    def __post_init__(self) -> None:
        if self.page < 1:
            raise ValueError(f"Pages count from 1, not {self.page}.")
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(
                f"A page holds 1 to {MAX_PAGE_SIZE} items, not {self.page_size}."
            )
        for bound in (self.min_price, self.max_price):
            if bound is not None and not bound >= 0:
                raise ValueError(f"A price bound must be 0 or more, not {bound}.")


# Default request for the catalog jobs.
FEATURED_REQUEST = CatalogRequest(
    make="korv",
    item_condition="used",
    min_price=20,
    max_price=2000,
    sort="price_asc",
    page=2,
)


def filter_text(catalog: DataFrame, request: CatalogRequest) -> DataFrame:
    """Apply each text filter as a case-insensitive substring match. Null values never match."""
    for name, column in TEXT_FILTERS.items():
        if text := getattr(request, name):
            catalog = catalog.filter(like(lower(column), contains_pattern(lit(text))))
    return catalog


def filter_price(catalog: DataFrame, request: CatalogRequest) -> DataFrame:
    """Keep rows within the request's price bounds. Any bound, even 0, excludes null prices.

    The bounds are rounded inwards and cast to the column's type to allow predicate pushdown.
    """
    price = col("current_price")
    if request.min_price is not None:
        is_satisfiable = lit(request.min_price <= MAX_AMOUNT)
        catalog = catalog.filter(
            is_satisfiable & (price >= _money_literal(request.min_price, ROUND_CEILING))
        )
    if request.max_price is not None:
        catalog = catalog.filter(
            price <= _money_literal(request.max_price, ROUND_FLOOR)
        )
    return catalog


def _money_literal(bound: float, rounding: str) -> Column:
    amount = Decimal(repr(float(min(bound, MAX_AMOUNT))))
    return lit(amount.quantize(Decimal("0.01"), rounding)).cast(MONEY)


def find_matching_snapshots(
    parts: DataFrame, prices: DataFrame, request: CatalogRequest
) -> DataFrame:
    """Return the snapshots that match all request filters, with their prices and ``sort_key``."""
    matches = filter_price(with_prices(filter_text(parts, request), prices), request)
    sort_expr = SORT_KEYS.get(request.sort, SORT_KEYS[DEFAULT_SORT])
    return matches.withColumn("sort_key", expr(f"nvl({sort_expr}, {NULLS_LAST})"))


def count_matches(
    parts: DataFrame, prices: DataFrame, request: CatalogRequest
) -> DataFrame:
    """Return one row with ``total`` matches and ``pages``. Read prices only if a bound is set."""
    is_unbounded = request.min_price is None and request.max_price is None
    matches = (
        filter_text(parts, request)
        if is_unbounded
        else find_matching_snapshots(parts, prices, request)
    )
    total = matches.selectExpr("count(*) AS total")
    return total.withColumn("pages", page_count(str(request.page_size)))


def page_count(page_size: str) -> Column:
    """Return the number of pages for ``total`` items. ``page_size`` is a SQL expression."""
    return expr(f"(total + {page_size} - 1) div {page_size}")


def with_first_image(snapshots: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``image``, the URL of the first image loaded for each snapshot, or null."""
    first_images = images.groupBy(SNAPSHOT_KEYS).agg(
        min_by("image_url", "id").alias("image")
    )
    return snapshots.join(first_images, SNAPSHOT_KEYS, "left")


def displayed_price() -> Column:
    """Build the ``price`` struct shown to buyers, or null if there is no current price."""
    numeric_fields = DISPLAY_PRICE_SCHEMA.names[1:-1]
    price_struct = struct(
        currency_or_default(), *numeric_fields, expr("nvl(is_bargain, false)")
    )
    return (
        when(isnotnull("current_price"), price_struct)
        .cast(DISPLAY_PRICE_SCHEMA)
        .alias("price")
    )


def summary_columns() -> list[Column | str]:
    """Return the search result columns. The input must have the price columns and ``image``."""
    return [*SNAPSHOT_KEYS, *SUMMARY_ATTRIBUTES, "image", displayed_price()]


def search_page(
    parts: DataFrame, prices: DataFrame, images: DataFrame, request: CatalogRequest
) -> DataFrame:
    """Return the response as one row: ``items``, ``total``, ``page``, ``page_size``, ``pages``.

    A single scan of the searched columns counts the matches and stages their sort keys. Other
    columns are read only for the listings on the page. An out-of-range page has no items but
    still reports the correct total.
    """
    sort_keys, metrics = stage_with_metrics(
        find_matching_snapshots(parts, prices, request).select(SORT_COLUMNS),
        total=count("*"),
    )
    offset = (request.page - 1) * request.page_size
    end = offset + request.page_size
    if end <= TOP_K_DEPTH:
        page_keys = (
            sort_keys.orderBy(SORT_COLUMNS).offset(offset).limit(request.page_size)
        )
    else:
        page_keys = (
            with_row_number(sort_keys, [], SORT_COLUMNS)
            .filter(f"pos > {offset} AND pos <= {end}")
            .drop("pos")
        )

    # At most MAX_PAGE_SIZE rows, so it is safe to collect, broadcast and aggregate into one array.
    arrow_table = page_keys.toArrow()
    page = broadcast(parts.sparkSession.createDataFrame(arrow_table, page_keys.schema))
    is_on_page = col("ref_no").isin(arrow_table["ref_no"].to_pylist())
    page_prices = prices.filter(is_on_page).join(page, SNAPSHOT_KEYS, "left_semi")
    page_images = images.filter(is_on_page).join(page, SNAPSHOT_KEYS, "left_semi")
    page_snapshots = with_prices(
        parts.filter(is_on_page).join(page, SNAPSHOT_KEYS), page_prices
    )
    item = struct("sort_key", *summary_columns())
    items = transform(
        array_sort(collect_list(item)), lambda row: row.dropFields("sort_key")
    )
    return (
        with_first_image(page_snapshots, page_images)
        .agg(items.alias("items"))
        .withColumn("total", lit(metrics["total"]).cast("long"))
        .selectExpr(
            "*", f"{request.page}L AS page", f"{request.page_size} AS page_size"
        )
        .withColumn("pages", page_count("page_size"))
    )


def catalog_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog: every snapshot with its price and first image."""
    parts, prices, images = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_images"
    )
    summaries = with_first_image(with_prices(parts, prices), images).select(
        summary_columns()
    )
    return summaries.select("*", "price.*").drop("price")


def catalog_count(
    spark: SparkSession, data_dir: str, request: CatalogRequest = FEATURED_REQUEST
) -> DataFrame:
    """Count the matching snapshots and result pages for a request."""
    return count_matches(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices"), request
    )


def catalog_sort(
    spark: SparkSession, data_dir: str, request: CatalogRequest = FEATURED_REQUEST
) -> DataFrame:
    """Export all matches for a request, unpaginated, with their positions in the sort order."""
    matches = find_matching_snapshots(
        *read_tables(spark, data_dir, "silver_parts", "silver_prices"), request
    )
    output_columns = [*SNAPSHOT_KEYS, "title", "people_viewing", "current_price"]
    return with_row_number(
        matches.select("sort_key", *output_columns), [], SORT_COLUMNS
    ).select("pos", *output_columns)


def catalog_search_page(
    spark: SparkSession, data_dir: str, request: CatalogRequest = FEATURED_REQUEST
) -> DataFrame:
    """Return the requested page as one row per item, each with the total match and page counts."""
    silver_tables = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_images"
    )
    items = search_page(*silver_tables, request).selectExpr(
        "*", "posexplode_outer(items) AS (n, item)"
    )
    flattened = items.selectExpr(
        "(page - 1) * page_size + n + 1 AS pos", "total", "pages", "item.*"
    )
    return flattened.select("*", "price.*").drop("price")
