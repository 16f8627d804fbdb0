"""Silver layer: listing records flattened into six typed, append-only tables.

Incoming rows are checked against each table before they are appended. Loads are therefore
idempotent, and a load that fails between two tables is completed by the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from listinglake.functions.dates import scraped_on
from listinglake.functions.text import PLACEHOLDER
from listinglake.ingest.batches import Batch, quarantine_invalid_rows
from listinglake.ingest.bronze import BRONZE_TABLE, parse_bronze_records
from listinglake.ingest.ledger import Ledger
from listinglake.operators.grouping import prepare_skew_join_lookup, get_first_per_key
from listinglake.schemas import (
    LONG,
    MONEY,
    SILVER,
    SNAPSHOT_KEYS,
    STRING,
    get_listing_key_column,
    struct,
)
from listinglake.session import run_concurrently
from listinglake.sources.history_table import HistoryTable
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import checkpoint, stage, staging_scope
from listinglake.sources.tables import spread
from listinglake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps the marketplace's specification keys to silver_parts columns.
SPECIFICATION_COLUMNS = {
    "Condition": "item_condition",
    "Make": "make",
    "Model": "model",
    "Product Name": "product_name",
    "Model Code": "model_code",
    "Reg. Year/month": "reg_year_month",
    "Mileage": "mileage",
    "Engine Model": "engine_model",
    "Engine Size": "engine_size",
    "Fuel": "fuel",
    "Drive": "drive",
    "Mission Type": "transmission",
    "Genuine Parts No.": "genuine_parts_no",
}
TITLE = "specifications['Product Name']"
# Row lineage: the source record and the row's position in that record's array.
LINEAGE_COLUMNS = ["source_key", "pos"]


@dataclass(frozen=True)
class SilverTable:
    """Defines how a silver table is derived from keyed records.

    A child table has one row per ``item`` of the ``elements`` array, identified within its snapshot
    by the ``identity`` column; other tables have one row per snapshot. Each column is read from the
    field of the same name under ``prefix``, unless ``sources`` overrides it with a SQL expression.
    """

    name: str
    sources: dict[str, str]
    prefix: str = "item."
    elements: str | None = None
    identity: str | None = None

    def rows(self, records: DataFrame, *extra_exprs: str) -> DataFrame:
        """Flatten ``records`` into table rows, with lineage in place of an id, plus ``extra_exprs``."""
        sources = {
            get_listing_key_column(self.name): "ref_no",
            "scraped_at": "scraped_at",
            **self.sources,
        }
        columns = [
            f"cast({sources.get(field.name, self.prefix + field.name)} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SILVER[self.name]
            if field.name != "id"
        ]
        explode_expr = (
            f"posexplode({self.elements}) AS (pos, item)"
            if self.elements
            else "0 AS pos"
        )
        return records.selectExpr("*", explode_expr).selectExpr(
            *LINEAGE_COLUMNS, *columns, *extra_exprs
        )

    def missing_rows(self, records: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``records`` whose snapshot and identity are not in ``existing_df``."""
        incoming_df = self.rows(records)
        snapshot_keys = [get_listing_key_column(self.name), "scraped_at"]
        # Wrap the identity in a struct to make the comparison null-safe.
        identity_expr = f"struct({self.identity or 0}) AS _identity"
        existing_keys = prepare_skew_join_lookup(
            existing_df.selectExpr(*snapshot_keys, identity_expr).distinct()
        )
        missing_df = incoming_df.selectExpr("*", identity_expr).join(
            existing_keys, existing_keys.columns, "left_anti"
        )
        return missing_df.selectExpr(*incoming_df.columns)

    def unseen_rows(
        self, records: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        """Return the new rows from ``records`` to append to ``existing_df``.

        If two records share a snapshot, attributes and price come from the smaller ``source_key``.
        New child rows may share an identity (e.g. two freight methods to one port) and are all kept.
        """
        new_df = (
            self.rows(records)
            if existing_df is None
            else self.missing_rows(records, existing_df)
        )
        return (
            new_df
            if self.elements
            else get_first_per_key(new_df, SNAPSHOT_KEYS, ["source_key"])
        )


SILVER_TABLES = {
    table.name: table
    for table in (
        SilverTable(
            "silver_parts",
            {
                "title": TITLE,
                "people_viewing": "people_viewing_now",
                **{
                    column: f"nullif(specifications['{key}'], '{PLACEHOLDER}')"
                    for key, column in SPECIFICATION_COLUMNS.items()
                },
            },
            prefix="",
        ),
        SilverTable(
            "silver_prices", {"is_bargain": "price.is_bargain_price"}, prefix="price."
        ),
        SilverTable(
            "silver_shipping",
            {},
            elements="shipping.options",
            identity="destination_port",
        ),
        SilverTable(
            "silver_similar",
            {
                "similar_ref_no": "item.ref_no",
                "item_name": "item.name",
                "item_condition": "item.condition",
            },
            elements="similar_items",
            identity="similar_ref_no",
        ),
        SilverTable(
            "silver_images",
            {"image_url": "item"},
            elements="images",
            identity="image_url",
        ),
        SilverTable(
            "silver_reviews",
            {"review_date": "item.date", "review_text": "item.text"},
            elements="reviews.reviews",
            identity="review_id",
        ),
    )
}


def rejection_reason() -> Column:
    """Return the reason a record cannot be loaded into silver, or null if it is valid."""
    amounts = (
        "concat(array(price.original_price, price.discount_price, price.current_price, "
        "price.you_save_amount), nvl(shipping.options.price, array()), "
        "nvl(similar_items.price, array()), nvl(similar_items.original_price, array()))"
    )
    overflows = f"a -> a IS NOT NULL AND try_cast(a AS {MONEY.simpleString()}) IS NULL"
    return expr(
        "CASE WHEN ref_no IS NULL THEN 'the record has no ref_no' "
        f"WHEN exists({amounts}, {overflows}) THEN 'an amount is too large to store' END"
    )


def quarantine_unloadable_records(warehouse: Warehouse, records: DataFrame) -> Batch:
    """Quarantine keyed records that fail silver validation, and stage the rest for reuse."""
    validated_df = records.withColumn("reason", rejection_reason())
    return quarantine_invalid_rows(warehouse, validated_df, "unloadable_records")


@staging_scope()
def promote(
    warehouse: Warehouse, records: DataFrame, tables: Iterable[str] = tuple(SILVER)
) -> dict[str, int]:
    """Append new rows from keyed ``records`` to each silver table; return the counts added."""
    batch = quarantine_unloadable_records(warehouse, records)
    if not batch.dates:
        return dict.fromkeys(tables, 0)

    def append_new_rows(table: str) -> int:
        target = warehouse.history(table)
        new_df = SILVER_TABLES[table].unseen_rows(batch.records, batch.overlap(target))
        return target.append(new_df, LINEAGE_COLUMNS, batch.tasks, batch.dates)

    return run_concurrently(warehouse.spark, append_new_rows, tables)


def promote_bronze(
    warehouse: Warehouse, tables: Iterable[str] = tuple(SILVER), recheck: bool = False
) -> dict[str, int]:
    """Incrementally load bronze into silver, completing any partial loads.

    After the first run, parse only new bronze rows and the dates where a silver table's row count
    no longer matches the ``Ledger``. ``recheck`` forces a full comparison.
    """
    bronze = warehouse.history(BRONZE_TABLE)
    high_watermark = bronze.highest_id()
    ledger = None if recheck else Ledger.read(warehouse)
    if ledger is None:
        pending_df = bronze.read()
    else:
        changed_dates = ledger.changed_dates(warehouse)
        if ledger.bronze_id == high_watermark and not changed_dates:
            return dict.fromkeys(tables, 0)
        new_df = bronze.read(after_id=ledger.bronze_id)
        pending_df = new_df.filter(~scraped_on(changed_dates)).union(
            bronze.read(changed_dates)
        )
    rows_added = promote(warehouse, parse_bronze_records(spread(pending_df)), tables)
    if rows_added.keys() == SILVER.keys():
        Ledger.write(warehouse, high_watermark)
    return rows_added


@staging_scope()
def rebuild_date(
    warehouse: Warehouse, day: date, accept_loss: bool = False
) -> dict[str, int]:
    """Rebuild one scrape date of silver from bronze, and return its row count per table.

    Snapshots no longer in bronze are preserved unchanged. Unreadable files are dropped only if the
    rebuilt date still reaches the row count in the ``Ledger``, or if ``accept_loss`` is set.
    """
    batch = quarantine_unloadable_records(
        warehouse, parse_bronze_records(warehouse.history(BRONZE_TABLE).read([day]))
    )
    ledger = Ledger.read(warehouse)

    def overwrite_partition(table: str) -> int:
        target = warehouse.history(table)
        rebuilt_df = SILVER_TABLES[table].unseen_rows(batch.records, None)
        preserved_df, has_corrupt_files = _read_unmatched_snapshots(
            target, day, batch.records
        )
        if has_corrupt_files and not accept_loss:
            expected_count = (
                ledger.rows.get(table, {}).get(day.isoformat()) if ledger else None
            )
            if (
                expected_count is None
                or preserved_df.count() + rebuilt_df.count() < expected_count
            ):
                raise ValueError(
                    f"{table} has unreadable files for {day} whose rows bronze may not hold. "
                    "Restore the files, or accept the loss."
                )
        return target.replace_date(day, rebuilt_df, LINEAGE_COLUMNS, preserved_df)

    return run_concurrently(warehouse.spark, overwrite_partition, SILVER)


def _read_unmatched_snapshots(
    table: HistoryTable, day: date, records: DataFrame
) -> tuple[DataFrame, bool]:
    """Return a date's readable rows with no match in ``records``, and whether any file was corrupt."""
    source_snapshots = prepare_skew_join_lookup(
        records.selectExpr(f"ref_no AS {table.owner}", "scraped_at").distinct()
    )

    def stage_unmatched(skip_damaged: bool) -> DataFrame:
        existing_df = table.read([day], skip_damaged=skip_damaged)
        return stage(
            existing_df.join(source_snapshots, source_snapshots.columns, "left_anti")
        )

    try:
        return stage_unmatched(skip_damaged=False), False
    except Py4JJavaError as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        log.warning("%s has unreadable files for %s.", table.folder.name, day)
        return stage_unmatched(skip_damaged=True), True


def _promote_table(
    spark: SparkSession, data_dir: str, location: str | None, table: str
) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir, [BRONZE_TABLE, table], location)
    batch = quarantine_unloadable_records(
        warehouse, parse_bronze_records(spread(warehouse.read(BRONZE_TABLE)))
    )
    target = warehouse.history(table)
    new_df = checkpoint(
        SILVER_TABLES[table].unseen_rows(batch.records, batch.overlap(target))
    )
    target.append(new_df, LINEAGE_COLUMNS, batch.tasks, batch.dates)
    return new_df


def promote_parts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the attributes of new bronze snapshots to silver, and return them."""
    return _promote_table(spark, data_dir, location, "silver_parts").drop(
        *LINEAGE_COLUMNS
    )


def promote_prices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the prices of new bronze snapshots to silver, exact to the cent, and return them."""
    return _promote_table(spark, data_dir, location, "silver_prices").drop(
        *LINEAGE_COLUMNS
    )


def promote_shipping(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new freight quotes from bronze to silver, and return them."""
    return _promote_table(spark, data_dir, location, "silver_shipping")


def promote_similar(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new recommended items from bronze to silver, and return them."""
    return _promote_table(spark, data_dir, location, "silver_similar")


def promote_images(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new image URLs from bronze to silver, and return them."""
    return _promote_table(spark, data_dir, location, "silver_images")


def promote_reviews(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new reviews from bronze to silver, and return them."""
    return _promote_table(spark, data_dir, location, "silver_reviews")


def silver_transform(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Promote bronze into all six silver tables, and report row counts before, added and after."""
    warehouse = Warehouse.copy_of(spark, data_dir, location=location)
    rows_added = promote_bronze(warehouse, recheck=True)
    rows_after = {
        table: sum(date_counts.values())
        for table, date_counts in Ledger.read(warehouse).rows.items()
    }
    rows_added["total"], rows_after["total"] = sum(rows_added.values()), sum(
        rows_after.values()
    )
    return create_literal_df(
        spark,
        [
            (
                table,
                rows_after[table] - rows_added[table],
                rows_added[table],
                rows_after[table],
            )
            for table in rows_added
        ],
        struct(table_name=STRING, rows_before=LONG, rows_added=LONG, rows_after=LONG),
    )


def silver_replay(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    day: date = date(2026, 6, 3),
) -> DataFrame:
    """Build silver from bronze alone, rebuild one scrape date, and aggregate each table by date."""
    warehouse = Warehouse.copy_of(spark, data_dir, [BRONZE_TABLE], location)
    promote_bronze(warehouse)
    rebuild_date(warehouse, day)

    def select_summary_columns(table: str) -> DataFrame:
        amount_expr = next(
            (c for c in ("current_price", "price") if c in SILVER[table].names), "NULL"
        )
        return warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "to_date(scraped_at) AS scrape_date",
            f"{get_listing_key_column(table)} AS ref_no",
            f"cast({amount_expr} AS {MONEY.simpleString()}) AS amount",
        )

    return (
        reduce(DataFrame.union, map(select_summary_columns, SILVER))
        .groupBy("table_name", "scrape_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ref_no").alias("listings"),
            F.sum("amount").alias("amount_sum"),
        )
    )
