"""Change tracking across scrapes: SCD Type 2 price history, attribute changes and review edits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, expr, get, lit, max_by

from listinglake.functions.dates import scraped_before
from listinglake.functions.money import currency_or_default
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.ordered import (
    ROW_COUNT,
    ROW_NUMBER,
    HotKeys,
    find_hot_keys,
    previous_row,
    with_running_aggregates,
)
from listinglake.schemas import (
    INT,
    LONG,
    MONEY,
    SILVER,
    SNAPSHOT_KEYS,
    STRING,
    TIMESTAMP,
    struct,
)
from listinglake.sources.storage import new_output_path, stage
from listinglake.sources.tables import read_table
from listinglake.sources.versions import VersionedTable

VERSIONED_COLUMNS = ["currency", "current_price", "original_price"]
PRICE_HISTORY_SCHEMA = struct(
    ref_no=STRING,
    version_no=INT,
    currency=STRING,
    current_price=MONEY,
    original_price=MONEY,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    snapshots=LONG,
)
TRACKED_ATTRIBUTES = [
    field.name
    for field in SILVER["silver_parts"]
    if field.dataType == STRING and field.name not in ("ref_no", "url")
]


def build_price_versions(
    prices: DataFrame, hot_keys: HotKeys | None = None, version_offset: str = "0"
) -> DataFrame:
    """Collapse each listing's consecutive equal prices into versions with validity intervals.

    ``version_offset`` is a SQL expression for the listing's number of versions before these rows.
    """
    hot_keys = find_hot_keys(prices, ["ref_no"]) if hot_keys is None else hot_keys
    snapshots = prices.withColumn("currency", currency_or_default()).selectExpr(
        *SNAPSHOT_KEYS, *VERSIONED_COLUMNS, f"{version_offset} AS settled"
    )
    aggregates = {
        "before": previous_row(*VERSIONED_COLUMNS),
        "place": ROW_NUMBER,
        "places": ROW_COUNT,
    }
    version_starts = with_running_aggregates(
        snapshots, ["ref_no"], ["scraped_at"], aggregates, hot_keys
    )
    version_starts = version_starts.filter(
        f"NOT before <=> struct({', '.join(VERSIONED_COLUMNS)})"
    )
    # In descending order, the previous row is the start of the next version.
    aggregates = {
        "after": previous_row("scraped_at", "place"),
        "from_end": ROW_NUMBER,
        "runs": ROW_COUNT,
    }
    return with_running_aggregates(
        version_starts, ["ref_no"], [desc("scraped_at")], aggregates, hot_keys
    ).selectExpr(
        "ref_no",
        "int(settled + runs - from_end + 1) AS version_no",
        *VERSIONED_COLUMNS,
        "scraped_at AS valid_from",
        "after.scraped_at AS valid_to",
        "nvl(after.place, places + 1) - place AS snapshots",
    )


def price_history(spark: SparkSession, location: str) -> VersionedTable:
    """Return the price history table at ``location``."""
    return VersionedTable(
        spark, location, PRICE_HISTORY_SCHEMA, ["ref_no", "version_no"]
    )


def merge_snapshots(
    history: VersionedTable, prices: DataFrame, new_prices: DataFrame
) -> None:
    """Incrementally merge ``new_prices``, the new subset of ``prices``, into the history.

    Only affected listings are recomputed, starting from the version in effect before their
    earliest new row, since a late-arriving row may split that version. Versions are never
    deleted, so an upsert is sufficient.
    """
    earliest_updates = new_prices.groupBy("ref_no").agg(
        F.min("scraped_at").alias("arrived_at")
    )
    effective_versions = (
        history.read()
        .join(prepare_skew_join_lookup(earliest_updates), "ref_no")
        .filter("valid_from < arrived_at")
        .groupBy("ref_no")
        .agg(F.max("valid_from").alias("since"), expr("max(version_no) - 1 AS settled"))
    )
    restart_points = stage(
        earliest_updates.join(effective_versions, "ref_no", "left").fillna(
            {"settled": 0}
        )
    )
    affected_prices = prices.join(restart_points, "ref_no").filter(
        "since IS NULL OR scraped_at >= since"
    )
    history.upsert(
        build_price_versions(
            affected_prices, find_hot_keys(prices, ["ref_no"]), "settled"
        )
    )


def detect_attribute_changes(parts: DataFrame) -> DataFrame:
    """Return one row per text attribute that differs from the listing's previous snapshot."""
    snapshots = parts.select(*SNAPSHOT_KEYS, array(TRACKED_ATTRIBUTES).alias("texts"))
    aggregates = {"before": previous_row("scraped_at", "texts")}
    return (
        with_running_aggregates(
            snapshots,
            ["ref_no"],
            ["scraped_at"],
            aggregates,
            find_hot_keys(parts, ["ref_no"]),
        )
        .filter("before.texts <> texts")
        .selectExpr(*SNAPSHOT_KEYS, "before", "posexplode(texts) AS (place, new_value)")
        .select(
            *SNAPSHOT_KEYS,
            get(lit(TRACKED_ATTRIBUTES), "place").alias("attribute_name"),
            expr("before.scraped_at AS previous_at"),
            expr("before.texts[place] AS old_value"),
            "new_value",
        )
        .filter("NOT old_value <=> new_value")
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's latest version, with first and last seen times and occurrence count.

    Reviews without an ID are deduplicated by author, date and text.
    """
    fallback_key = expr(
        "if(review_id IS NULL, struct(reviewer_name, review_date, review_text), NULL)"
    )
    output_columns = [
        "id",
        "ref_no",
        "review_id",
        "rating",
        "reviewer_name",
        "review_date",
        "review_text",
    ]
    return (
        reviews.groupBy("ref_no", "review_id", fallback_key.alias("wording"))
        .agg(
            max_by(F.struct(output_columns), F.struct("scraped_at", "id")).alias(
                "latest"
            ),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .select("latest.*", "first_seen", "last_seen", "sightings")
    )


def price_history_intervals(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: date = date(2026, 5, 1),
) -> DataFrame:
    """Write the price history before ``since``, merge later snapshots, and return the table."""
    prices = read_table(spark, data_dir, "silver_prices")
    is_recent = ~scraped_before(since)
    history = price_history(spark, location or new_output_path(spark, "price-history"))
    history.replace(build_price_versions(prices.filter(~is_recent)))
    merge_snapshots(history, prices, prices.filter(is_recent))
    return history.read()


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's attribute changes between consecutive scrapes."""
    return detect_attribute_changes(read_table(spark, data_dir, "silver_parts"))


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews across scrapes, keeping the latest version of each."""
    return get_latest_reviews(read_table(spark, data_dir, "silver_reviews"))
