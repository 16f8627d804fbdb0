"""Catalog table with one row per listing, maintained by upserting newer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from listinglake.ingest.bronze import parse_bronze_records
from listinglake.ingest.silver import TITLE, rejection_reason
from listinglake.operators.grouping import get_first_per_key
from listinglake.schemas import INT, MONEY, SNAPSHOT_KEYS, STRING, TIMESTAMP, struct
from listinglake.snapshots import get_latest_parts, with_prices
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_tables, spread
from listinglake.sources.versions import VersionedTable

# ``outcome`` is 'kept' for rows loaded from silver, and 'inserted' or 'updated' for upserted rows.
CURRENT_CATALOG_SCHEMA = struct(
    ref_no=STRING,
    scraped_at=TIMESTAMP,
    title=STRING,
    people_viewing=INT,
    current_price=MONEY,
    outcome=STRING,
)


def get_catalog_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the catalog table at ``location``."""
    return VersionedTable(spark, location, CURRENT_CATALOG_SCHEMA, ["ref_no"])


def rebuild_catalog(
    catalog: VersionedTable, parts: DataFrame, prices: DataFrame
) -> None:
    """Overwrite the catalog with each listing's latest silver snapshot."""
    latest_snapshots = with_prices(
        get_latest_parts(parts, "title", "people_viewing"), prices
    )
    catalog.replace(latest_snapshots.withColumn("outcome", lit("kept")))


def merge_bronze(catalog: VersionedTable, bronze: DataFrame) -> None:
    """Upsert each listing's latest valid record, unless the existing row is at least as recent."""
    valid_records = parse_bronze_records(bronze).filter(rejection_reason().isNull())
    incoming = valid_records.selectExpr(
        *SNAPSHOT_KEYS,
        "source_key",
        f"{TITLE} AS title",
        "people_viewing_now AS people_viewing",
        f"cast(price.current_price AS {MONEY.simpleString()}) AS current_price",
    )
    latest_records = get_first_per_key(
        incoming, ["ref_no"], [desc("scraped_at"), "source_key"]
    )
    existing = catalog.read().selectExpr("ref_no", "scraped_at AS stored_at")
    catalog.upsert(
        latest_records.join(existing, "ref_no", "left")
        .filter("stored_at IS NULL OR scraped_at > stored_at")
        .withColumn("outcome", expr("if(stored_at IS NULL, 'inserted', 'updated')"))
    )


def current_catalog_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the catalog from silver, upsert bronze records into it, and return the result."""
    parts, prices, bronze = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "bronze_listings"
    )
    catalog = get_catalog_table(spark, location or new_output_path(spark, "catalog"))
    rebuild_catalog(catalog, parts, prices)
    merge_bronze(catalog, spread(bronze))
    return catalog.read()
