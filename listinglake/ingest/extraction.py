"""Extract typed rows and complete listing records from fetched detail pages.

Each job extracts only the fields it needs, within the scan task. Pages are deduplicated after
extraction, so only the extracted text is shuffled, not the HTML.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from listinglake.functions.markup import Field, select_from_html
from listinglake.functions.money import DEFAULT_CURRENCY
from listinglake.functions.text import normalize_digits
from listinglake.functions.urls import resolve_url
from listinglake.ingest import layout
from listinglake.ingest.batches import Batch, quarantine_invalid_rows
from listinglake.ingest.records import list_lengths, nullify_placeholders
from listinglake.sources.tables import read_table, spread
from listinglake.sources.warehouse import Warehouse

PAGE_KEYS = ["url", "scraped_at"]
# Java's Unicode whitespace class omits four separator control characters that must also be trimmed.
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITESPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def extract_page_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Return one row per distinct page with the extracted ``fields`` and a ``has_body`` flag.

    ``has_body`` is false for a blank page and null for a failed fetch.
    """
    extracted = pages.select(
        *PAGE_KEYS,
        col("html").rlike(NON_WHITESPACE).alias("has_body"),
        select_from_html("html", **fields).alias("parts"),
    )
    return extracted.dropDuplicates(PAGE_KEYS).select(*PAGE_KEYS, "has_body", "parts.*")


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract one listing record per distinct page, with a rejection ``reason`` if it is invalid.

    A page is invalid if it was not fetched, is blank, cannot be parsed, or has a price whose first
    amount match is malformed (e.g. 'Sale, $5'). Storing that price as null would hide the error.
    """
    reason = (
        when(isnull("has_body"), "the page could not be fetched")
        .when(~col("has_body"), "the page is blank")
        .when(isnotnull("error"), concat(lit("the page cannot be parsed: "), "error"))
        .when(_has_invalid_amount(), "an amount on the page cannot be read")
    )
    return _deduplicate_tiles(extract_page_fields(pages, layout.WHOLE_PAGE)).select(
        *PAGE_KEYS,
        _ref_no().alias("ref_no"),
        _item_location().alias("item_location"),
        _price().alias("price"),
        _viewers().alias("people_viewing_now"),
        nullify_placeholders(_specifications()).alias("specifications"),
        _description().alias("description"),
        _images().alias("images"),
        _struct(destination_country=col("country"), options=_shipping_quotes()).alias(
            "shipping"
        ),
        _similar_items().alias("similar_items"),
        when(isnotnull("review_section"), _review_block()).alias("reviews"),
        reason.alias("reason"),
    )


def screen_pages(warehouse: Warehouse, pages: DataFrame) -> Batch:
    """Extract records from the distinct pages and quarantine invalid pages."""
    return quarantine_invalid_rows(
        warehouse, extract_page_records(pages), "rejected_pages"
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _extract_amount_text(text: Column | str) -> Column:
    return regexp_extract(normalize_digits(text), layout.AMOUNT, 0)


def _parse_amount(text: Column | str) -> Column:
    return replace(_extract_amount_text(text), lit(",")).try_cast("double")


def _parse_integer(text: str, pattern: str) -> Column:
    return regexp_extract(normalize_digits(text), pattern, 1).try_cast("int")


def _has_invalid_amount() -> Column:
    links = col("tiles.link")
    price_box_texts = array(
        "price_box.original", "price_box.current", "price_box.saving"
    )
    amount_texts = concat(
        price_box_texts, "quotes.price", links["price"], links["original"]
    )
    return exists(
        amount_texts,
        lambda text: text.contains(",") & _extract_amount_text(text).rlike("^,+$"),
    )


def _ref_no() -> Column:
    return nullif(trim(regexp_replace("ref_input", f"{WHITESPACE}+", " ")), lit(""))


def _item_location() -> Column:
    is_location_sql = (
        f"r -> r.value_cells > 0 AND r.key RLIKE '(?i)^{layout.LOCATION_LABEL}$'"
    )
    return expr(f"get(filter(item_rows, {is_location_sql}), 0).value")


def _viewers() -> Column:
    return _parse_integer("viewers", "^([0-9]+)$")


def _price() -> Column:
    return _struct(
        currency=lit(DEFAULT_CURRENCY),
        original_price=_parse_amount("price_box.original"),
        discount_price=expr("double(NULL)"),
        current_price=_parse_amount("price_box.current"),
        you_save_amount=_parse_amount("price_box.saving"),
        you_save_percent=_parse_integer("price_box.saving", layout.PERCENT),
        is_bargain_price=expr("price_box IS NOT NULL AND bargain_badges > 0"),
    )


def _specifications() -> Column:
    rows_sql = "filter(nvl(spec_table.rows, array()), r -> r.key IS NOT NULL AND r.value_cells > 0)"
    upsert_sql = (
        "map_concat(map_filter(specs, (k, v) -> k <> r.key), map(r.key, r.value))"
    )
    empty_map_sql = "cast(map() AS map<string,string>)"
    return expr(f"aggregate({rows_sql}, {empty_map_sql}, (specs, r) -> {upsert_sql})")


def _description() -> Column:
    source_lines = split(regexp_replace("description_text", "[ \t\u3000]+", " "), "\n")
    trimmed = transform(
        source_lines,
        lambda line: regexp_extract(
            line, f"(?s){NON_WHITESPACE}(?:.*{NON_WHITESPACE})?", 0
        ),
    )
    return nullif(array_join(array_remove(trimmed, ""), "\n"), lit(""))


def _images() -> Column:
    photos_sql = "if(size(linked_photos) > 0, linked_photos, inline_photos)"
    resolved_url_sql = resolve_url("url", "photo.address")
    return expr(f"array_distinct(transform({photos_sql}, photo -> {resolved_url_sql}))")


def _shipping_quotes() -> Column:
    return transform(
        "quotes",
        lambda quote: _struct(
            destination_port=quote["port"],
            freight_method=quote["method"],
            price=_parse_amount(quote["price"]),
            currency=lit(DEFAULT_CURRENCY),
            etd=regexp_replace(quote["etd"], layout.ETD_LABEL, ""),
            eta=regexp_replace(quote["eta"], layout.ETA_LABEL, ""),
            estimated_delivery=regexp_replace(
                quote["estimate"], layout.ESTIMATE_LABEL, ""
            ),
        ),
    )


def _deduplicate_tiles(page_fields: DataFrame) -> DataFrame:
    """Resolve each tile's ``url`` and ``image``, and keep the first tile for each URL."""
    url_sql, image_sql = (
        resolve_url("url", f"t.link.{name}") for name in ("address", "image")
    )
    tile_sql = f"struct(t.link, t.tag, {url_sql} AS url, {image_sql} AS image)"
    resolved_tiles = expr(
        f"transform(filter(tiles, t -> t.link IS NOT NULL), t -> {tile_sql})"
    )
    unique_tiles = expr(
        "filter(tiles, (t, i) -> array_position(tiles.url, t.url) = i + 1)"
    )
    return page_fields.withColumn("tiles", resolved_tiles).withColumn(
        "tiles", unique_tiles
    )


def _similar_items() -> Column:
    def parse_tile(tile: Column) -> Column:
        link = tile["link"]
        return _struct(
            ref_no=link["ref_no"],
            url=tile["url"],
            name=link["title"],
            image=tile["image"],
            condition=link["condition"],
            price=_parse_amount(link["price"]),
            original_price=_parse_amount(link["original"]),
            currency=lit(DEFAULT_CURRENCY),
            discount_label=link["label"],
            tag=tile["tag"],
        )

    return transform("tiles", parse_tile)


def _review(entry: Column) -> Column:
    byline, stars = entry["byline"], entry["stars"]
    byline_text = byline["whole"]
    name_country_pattern = r"^(.*?)\(([^)]+)\)"
    name, country = (
        when(
            byline_text.rlike(name_country_pattern),
            trim(regexp_extract(byline_text, name_country_pattern, group)),
        )
        for group in (1, 2)
    )
    review_id = replace(entry["id"], lit(layout.REVIEW_ID_PREFIX))
    is_verified = byline["buyer_type"].rlike(f"(?i){layout.VERIFIED_WORD}")
    return _struct(
        review_id=when(review_id != "", review_id),
        rating=when(stars > 0, stars),
        reviewer_name=name,
        reviewer_country=country,
        date=byline["date"],
        verified_buyer=is_verified.eqNullSafe(True),
        text=entry["body"],
    )


def _review_block() -> Column:
    return _struct(
        total_reviews_text=col("review_section.total"),
        total_reviews_count=_parse_integer("review_section.total", "([0-9]+)"),
        average_rating=expr("nullif(review_section.stars, 0)"),
        reviews_scraped=size("review_section.entries"),
        reviews=transform("review_section.entries", _review),
    )


def _read_page_fields(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Field]
) -> DataFrame:
    return extract_page_fields(
        spread(read_table(spark, data_dir, "detail_pages")), fields
    ).filter("has_body")


def extract_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail page's listing number, item location and viewer count."""
    return _read_page_fields(spark, data_dir, layout.HEADER).select(
        *PAGE_KEYS,
        _ref_no().alias("ref_no"),
        _item_location().alias("item_location"),
        _viewers().alias("people_viewing_now"),
    )


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prices, advertised discount and bargain flag from each detail page."""
    prices = _read_page_fields(spark, data_dir, layout.PRICES).withColumn(
        "price", _price()
    )
    return prices.select(*PAGE_KEYS, "price.*").drop("discount_price")


def extract_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's specifications as key-value rows, keeping the last value per key."""
    return _read_page_fields(spark, data_dir, layout.SPECIFICATIONS).select(
        *PAGE_KEYS, explode(_specifications()).alias("spec_key", "spec_value")
    )


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's description, trimming lines and dropping blank ones."""
    return _read_page_fields(spark, data_dir, layout.DESCRIPTION).select(
        *PAGE_KEYS, _description().alias("description")
    )


def extract_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's distinct image URLs in order, preferring linked over inline thumbnails."""
    return _read_page_fields(spark, data_dir, layout.IMAGES).select(
        *PAGE_KEYS, posexplode(_images()).alias("pos", "image_url")
    )


def extract_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's freight quotes in order, with the selected destination country."""
    quotes = _read_page_fields(spark, data_dir, layout.SHIPPING).select(
        *PAGE_KEYS, "country", posexplode(_shipping_quotes()).alias("pos", "quote")
    )
    return quotes.selectExpr(
        *PAGE_KEYS, "pos", "country AS destination_country", "quote.*"
    )


def extract_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's recommended items in order, deduplicated by URL."""
    items = _deduplicate_tiles(
        _read_page_fields(spark, data_dir, layout.SIMILAR_ITEMS)
    ).select(*PAGE_KEYS, posexplode(_similar_items()).alias("pos", "item"))
    return items.selectExpr(
        *PAGE_KEYS,
        "pos",
        "item.ref_no AS similar_ref_no",
        "item.url AS item_url",
        "item.name AS item_name",
        "item.image",
        "item.condition AS item_condition",
        "item.price",
        "item.original_price",
        "item.currency",
        "item.discount_label",
        "item.tag",
    )


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer reviews from each detail page in display order."""
    reviews = _read_page_fields(spark, data_dir, layout.REVIEWS).select(
        *PAGE_KEYS, posexplode("review_section.entries").alias("pos", "entry")
    )
    parsed = reviews.withColumn("review", _review(col("entry"))).select(
        *PAGE_KEYS, "pos", "review.*"
    )
    return parsed.withColumnsRenamed({"date": "review_date", "text": "review_text"})


def extract_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reported total, rating and displayed count from each page's review section."""
    review_pages = _read_page_fields(spark, data_dir, layout.REVIEWS).filter(
        "review_section IS NOT NULL"
    )
    return (
        review_pages.withColumn("block", _review_block())
        .select(*PAGE_KEYS, "block.*")
        .drop("reviews")
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each detail page's listing record, including any rejection reason."""
    return extract_page_records(
        spread(read_table(spark, data_dir, "detail_pages"))
    ).select(
        *PAGE_KEYS,
        "reason",
        "ref_no",
        "item_location",
        "people_viewing_now",
        "price.current_price",
        "description",
        *list_lengths(),
    )
