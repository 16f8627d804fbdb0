"""Bronze layer: validated records stored as JSON, deduplicated by a deterministic source key."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    explode,
    expr,
    from_json,
    inline_outer,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from listinglake.functions.dates import format_iso_timestamp
from listinglake.ingest.batches import Batch
from listinglake.ingest.records import (
    list_lengths,
    screen_payloads,
    nullify_placeholders,
)
from listinglake.operators.grouping import get_first_per_key
from listinglake.schemas import LISTING
from listinglake.sources.json_files import read_json_arrays, write_json_arrays
from listinglake.sources.storage import new_output_path
from listinglake.sources.tables import read_table, spread
from listinglake.sources.versions import VersionStore
from listinglake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze_listings"
IDENTITY_COLUMNS = ["ref_no", "url", "scraped_at"]
CONTENT_COLUMNS = [name for name in LISTING.names if name not in IDENTITY_COLUMNS]


def source_key() -> Column:
    """Return the SHA-256 hash of ``ref_no|url|scraped_at``, which is stable across redeliveries."""
    ref_no = expr("coalesce(ref_no, '')")
    return sha2(concat_ws("|", ref_no, "url", format_iso_timestamp("scraped_at")), 256)


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Convert listing records to bronze rows, serializing every field to ``raw_json``.

    If ``record_id`` is present, deduplicate by source key and keep the earliest record.
    """
    keyed = records.withColumn("source_key", source_key())
    if "record_id" in records.columns:
        keyed = get_first_per_key(keyed, ["source_key"], ["record_id"])
    record_struct = struct(*LISTING.names).withField(
        "scraped_at", format_iso_timestamp("scraped_at")
    )
    raw_json = to_json(record_struct, {"ignoreNullFields": "false"})
    return keyed.select("source_key", *IDENTITY_COLUMNS, raw_json.alias("raw_json"))


def append_bronze(warehouse: Warehouse, batch: Batch) -> int:
    """Append records not already in bronze and return the number of rows added."""
    if not batch.dates:
        return 0
    bronze = warehouse.history(BRONZE_TABLE)
    new_rows = to_bronze_rows(batch.records).join(
        batch.overlap(bronze), "source_key", "left_anti"
    )
    timestamped_rows = new_rows.withColumn("ingested_at", current_timestamp())
    return bronze.append(timestamped_rows, ["source_key"], batch.tasks, batch.dates)


def parse_bronze_records(
    bronze: DataFrame, fields: Sequence[str] = tuple(CONTENT_COLUMNS)
) -> DataFrame:
    """Parse ``fields`` from ``raw_json``, keeping the source key and identity columns."""
    parsed = from_json("raw_json", StructType([LISTING[name] for name in fields]))
    # Use a generator so each row is parsed once, even if several fields or filters use the result.
    return bronze.select("source_key", *IDENTITY_COLUMNS, inline_outer(array(parsed)))


def explode_specifications(bronze: DataFrame) -> DataFrame:
    """Return one row per bronze record and specification key, with placeholder dashes as null."""
    entries = explode(nullify_placeholders(col("specifications")))
    records = parse_bronze_records(bronze, ["specifications"])
    return records.select("source_key", entries.alias("spec_key", "spec_value"))


def profile_specifications(specifications: DataFrame) -> DataFrame:
    """Compute total, non-null and distinct counts and the most frequent value for each key."""
    counts = specifications.groupBy("spec_key", "spec_value").count()
    non_null_count_sql = "if(spec_value IS NULL, 0, count)"
    most_frequent_sql = "min(if(spec_value IS NULL, NULL, struct(-count, spec_value)))"
    return counts.groupBy("spec_key").agg(
        expr("sum(count) AS records"),
        expr(f"sum({non_null_count_sql}) AS filled"),
        expr("count(spec_value) AS distinct_values"),
        expr(f"{most_frequent_sql}.spec_value AS top_value"),
        expr(f"max({non_null_count_sql}) AS top_count"),
    )


def bronze_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new, valid landed records to bronze and return the inserted rows as stored."""
    warehouse = Warehouse.copy_of(spark, data_dir, [BRONZE_TABLE], location)
    landed = spread(read_table(spark, data_dir, "listing_feed"))
    batch = screen_payloads(warehouse, landed)
    bronze = warehouse.history(BRONZE_TABLE)
    previous_max_id = bronze.highest_id()
    log.info("Added %d rows to bronze.", append_bronze(warehouse, batch))
    inserted_rows = bronze.read(after_id=previous_max_id)
    return parse_bronze_records(
        inserted_rows, ["price", "specifications", "images"]
    ).selectExpr(
        "source_key",
        *IDENTITY_COLUMNS,
        "price.currency",
        "price.current_price",
        "specifications['Make'] AS make",
        "size(images) AS image_count",
    )


def normalize_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read free-form bronze specifications as key-value rows, with placeholder dashes as null."""
    return explode_specifications(read_table(spark, data_dir, BRONZE_TABLE))


def specification_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and completeness of each specification key in bronze."""
    return profile_specifications(normalize_specifications(spark, data_dir))


def listing_json_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export bronze records as JSON array files, then read them back and return a summary."""
    bronze = spread(read_table(spark, data_dir, BRONZE_TABLE))
    records = bronze.select(inline_outer(array(from_json("raw_json", LISTING))))
    with VersionStore(
        spark, location or new_output_path(spark, "listings")
    ).writing() as path:
        write_json_arrays(records, path)
    return read_json_arrays(spark, path, LISTING).select(
        "url",
        "scraped_at",
        "ref_no",
        "description",
        "price.current_price",
        *list_lengths(),
    )
