"""Schema definitions for the listing record and every table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)

# Composite key of a snapshot: one scrape of one listing.
SNAPSHOT_KEYS = ["ref_no", "scraped_at"]


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICE = struct(
    currency=STRING,
    original_price=DOUBLE,
    discount_price=DOUBLE,
    current_price=DOUBLE,
    you_save_amount=DOUBLE,
    you_save_percent=INT,
    is_bargain_price=BOOLEAN,
)
SHIPPING_OPTION = struct(
    destination_port=STRING,
    freight_method=STRING,
    price=DOUBLE,
    currency=STRING,
    etd=STRING,
    eta=STRING,
    estimated_delivery=STRING,
)
SIMILAR_ITEM = struct(
    ref_no=STRING,
    url=STRING,
    name=STRING,
    image=STRING,
    condition=STRING,
    price=DOUBLE,
    original_price=DOUBLE,
    currency=STRING,
    discount_label=STRING,
    tag=STRING,
)
REVIEW = struct(
    review_id=STRING,
    rating=INT,
    reviewer_name=STRING,
    reviewer_country=STRING,
    date=STRING,
    verified_buyer=BOOLEAN,
    text=STRING,
)
LISTING = struct(
    url=STRING,
    scraped_at=TIMESTAMP,
    ref_no=STRING,
    item_location=STRING,
    price=PRICE,
    people_viewing_now=INT,
    specifications=MapType(STRING, STRING),
    description=STRING,
    images=ArrayType(STRING),
    shipping=struct(destination_country=STRING, options=ArrayType(SHIPPING_OPTION)),
    similar_items=ArrayType(SIMILAR_ITEM),
    reviews=struct(
        total_reviews_text=STRING,
        total_reviews_count=INT,
        average_rating=INT,
        reviews_scraped=INT,
        reviews=ArrayType(REVIEW),
    ),
)

INPUTS = {
    "search_pages": struct(
        crawl_id=LONG, page_no=INT, url=STRING, fetched_at=TIMESTAMP, html=STRING
    ),
    "detail_pages": struct(url=STRING, scraped_at=TIMESTAMP, html=STRING),
    "listing_feed": struct(record_id=LONG, landed_at=TIMESTAMP, payload=STRING),
    "saved_searches": struct(
        search_id=LONG,
        make=STRING,
        model=STRING,
        item_condition=STRING,
        category=STRING,
        subcategory=STRING,
        min_price=DOUBLE,
        max_price=DOUBLE,
        sort_by=STRING,
        page_no=INT,
        page_size=INT,
        keywords=STRING,
    ),
    "currency_rates": struct(
        currency=STRING, rate_date=DATE, usd_rate=DecimalType(12, 6)
    ),
    "search_judgments": struct(
        judgment_id=LONG,
        keywords=STRING,
        ref_no=STRING,
        relevant=BOOLEAN,
        judged_at=TIMESTAMP,
    ),
    "listing_outcomes": struct(
        outcome_id=LONG,
        ref_no=STRING,
        closed_at=TIMESTAMP,
        outcome=STRING,
        final_price=MONEY,
        currency=STRING,
    ),
}

BRONZE = {
    "bronze_listings": struct(
        source_key=STRING,
        ref_no=STRING,
        url=STRING,
        scraped_at=TIMESTAMP,
        raw_json=STRING,
        ingested_at=TIMESTAMP,
    ),
}

SILVER = {
    "silver_parts": struct(
        id=LONG,
        ref_no=STRING,
        scraped_at=TIMESTAMP,
        url=STRING,
        title=STRING,
        item_condition=STRING,
        make=STRING,
        model=STRING,
        product_name=STRING,
        model_code=STRING,
        reg_year_month=STRING,
        mileage=STRING,
        engine_model=STRING,
        engine_size=STRING,
        fuel=STRING,
        drive=STRING,
        transmission=STRING,
        genuine_parts_no=STRING,
        description=STRING,
        people_viewing=INT,
    ),
    "silver_prices": struct(
        id=LONG,
        ref_no=STRING,
        scraped_at=TIMESTAMP,
        currency=STRING,
        original_price=MONEY,
        current_price=MONEY,
        you_save_amount=MONEY,
        you_save_percent=INT,
        is_bargain=BOOLEAN,
    ),
    "silver_shipping": struct(
        id=LONG,
        ref_no=STRING,
        scraped_at=TIMESTAMP,
        destination_port=STRING,
        freight_method=STRING,
        price=MONEY,
        currency=STRING,
        etd=STRING,
        eta=STRING,
        estimated_delivery=STRING,
    ),
    "silver_similar": struct(
        id=LONG,
        listing_ref_no=STRING,
        scraped_at=TIMESTAMP,
        similar_ref_no=STRING,
        item_name=STRING,
        url=STRING,
        image=STRING,
        item_condition=STRING,
        price=MONEY,
        original_price=MONEY,
        currency=STRING,
        discount_label=STRING,
        tag=STRING,
    ),
    "silver_images": struct(
        id=LONG, ref_no=STRING, scraped_at=TIMESTAMP, image_url=STRING
    ),
    "silver_reviews": struct(
        id=LONG,
        ref_no=STRING,
        scraped_at=TIMESTAMP,
        review_id=STRING,
        rating=INT,
        reviewer_name=STRING,
        reviewer_country=STRING,
        review_date=STRING,
        verified_buyer=BOOLEAN,
        review_text=STRING,
    ),
}

GOLD = {
    "gold_daily_price_summary": struct(
        ref_no=STRING,
        scrape_date=DATE,
        current_price=MONEY,
        original_price=MONEY,
        you_save_percent=INT,
        is_bargain=BOOLEAN,
        scraped_at=TIMESTAMP,
    ),
    "gold_shipping_cost_by_port": struct(
        destination_port=STRING,
        freight_method=STRING,
        option_count=LONG,
        avg_price=DOUBLE,
        min_price=MONEY,
        max_price=MONEY,
    ),
    "gold_parts_summary": struct(
        ref_no=STRING,
        title=STRING,
        make=STRING,
        model=STRING,
        product_name=STRING,
        model_code=STRING,
        reg_year_month=STRING,
        mileage=STRING,
        engine_model=STRING,
        engine_size=STRING,
        fuel=STRING,
        drive=STRING,
        transmission=STRING,
        genuine_parts_no=STRING,
        image_count=LONG,
        review_count=LONG,
        avg_rating=DOUBLE,
    ),
    "gold_shipping_summary": struct(
        ref_no=STRING,
        port_count=LONG,
        method_count=LONG,
        avg_price=DOUBLE,
        min_price=MONEY,
        max_price=MONEY,
    ),
}

QUARANTINE = {
    "rejected_pages": struct(url=STRING, scraped_at=TIMESTAMP, reason=STRING),
    "rejected_payloads": struct(record_id=LONG, payload=STRING, reason=STRING),
    "unloadable_records": struct(
        source_key=STRING, url=STRING, scraped_at=TIMESTAMP, reason=STRING
    ),
}

TABLES = {**INPUTS, **BRONZE, **SILVER, **GOLD, **QUARANTINE}


def get_listing_key_column(table: str) -> str | None:
    """Return the name of the table's listing key column, or ``None`` if it has none."""
    columns = TABLES[table].names
    return next(
        (name for name in ("listing_ref_no", "ref_no") if name in columns), None
    )
