"""Incremental ELT and ETL loads from fetched pages to gold."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit, to_date

from listinglake.gold.reports import refresh_gold
from listinglake.ingest.batches import Batch
from listinglake.ingest.bronze import BRONZE_TABLE, append_bronze, source_key
from listinglake.ingest.discovery import (
    PAGE_LIMIT,
    filter_queued_pages,
    get_stored_refs,
    build_url_queue,
)
from listinglake.ingest.extraction import screen_pages
from listinglake.ingest.ledger import Ledger
from listinglake.ingest.silver import promote, promote_bronze
from listinglake.plans.run_log import logged
from listinglake.schemas import (
    GOLD,
    INT,
    LONG,
    SILVER,
    SNAPSHOT_KEYS,
    STRING,
    get_listing_key_column,
    struct,
)
from listinglake.session import run_concurrently
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import stage, stage_with_metrics, staging_scope
from listinglake.sources.tables import read_tables, spread
from listinglake.sources.warehouse import LAYER_BY_TABLE, Warehouse

CHILD_COUNT_COLUMNS = {
    "silver_shipping": "shipping_rows",
    "silver_similar": "similar_rows",
    "silver_images": "image_rows",
    "silver_reviews": "review_rows",
}


def load_elt(warehouse: Warehouse, batch: Batch) -> dict[str, int]:
    """Append a batch to bronze, then derive silver from all stored bronze records."""
    return {BRONZE_TABLE: append_bronze(warehouse, batch)} | promote_bronze(warehouse)


def load_etl(warehouse: Warehouse, batch: Batch) -> dict[str, int]:
    """Write silver directly from the batch, and keep the batch in bronze only for auditing."""
    keyed_records = batch.records.withColumn("source_key", source_key())
    rows_written = {BRONZE_TABLE: append_bronze(warehouse, batch)} | promote(
        warehouse, keyed_records
    )
    Ledger.note_new_dates(warehouse)
    return rows_written


LOADERS: dict[str, Callable[[Warehouse, Batch], dict[str, int]]] = {
    "elt": load_elt,
    "etl": load_etl,
}


def run_load(
    warehouse: Warehouse,
    search_pages: DataFrame,
    detail_pages: DataFrame,
    mode: str = "elt",
    page_limit: int = PAGE_LIMIT,
    create_tables: bool = False,
) -> dict[str, int]:
    """Queue new listings, extract their pages, load the records and refresh gold.

    Returns ``links_queued`` and the row count written to each table, and records them in the run
    log. Failures are logged there too and re-raised; the next run completes the remaining work.
    """
    if mode not in LOADERS:
        raise ValueError(f"Unknown mode {mode!r}; choose from {list(LOADERS)}.")
    with logged(warehouse, mode) as metrics, staging_scope():
        if create_tables:
            warehouse.create_tables()
        stored_refs = get_stored_refs(warehouse.read(BRONZE_TABLE))
        links = build_url_queue(search_pages, stored_refs, page_limit)
        queue, queue_metrics = stage_with_metrics(links, links_queued=count("*"))
        metrics |= queue_metrics
        batch = screen_pages(
            warehouse, spread(filter_queued_pages(detail_pages, queue), detail_pages)
        )
        metrics |= LOADERS[mode](warehouse, batch)
        metrics |= refresh_gold(warehouse)
    return metrics


def with_snapshot_contents(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's stored ``current_price`` and its row count in each child table.

    Scans are limited to the dates and times covered by ``snapshots``.
    """
    batch = Batch.of(snapshots.withColumn("reason", lit(None).cast("string")))
    child_dfs = (
        batch.overlap(warehouse.history(table)).selectExpr(
            f"{get_listing_key_column(table)} AS ref_no",
            "scraped_at",
            f"'{table}' AS child",
        )
        for table in CHILD_COUNT_COLUMNS
    )
    count_exprs = [
        expr(f"count_if(child = '{t}') AS {name}")
        for t, name in CHILD_COUNT_COLUMNS.items()
    ]
    child_counts = (
        reduce(DataFrame.union, child_dfs).groupBy(SNAPSHOT_KEYS).agg(*count_exprs)
    )
    prices = batch.overlap(warehouse.history("silver_prices")).select(
        *SNAPSHOT_KEYS, "current_price"
    )
    joined = batch.records.join(prices, SNAPSHOT_KEYS, "left").join(
        child_counts, SNAPSHOT_KEYS, "left"
    )
    return joined.fillna(0, list(CHILD_COUNT_COLUMNS.values()))


def read_fetched_pages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the search pages and detail pages in ``data_dir`` as inputs for ``run_load``."""
    search_pages, detail_pages = read_tables(
        spark, data_dir, "search_pages", "detail_pages"
    )
    return [spread(search_pages), detail_pages]


def elt_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the main ELT load on a warehouse copy and return counts for all eleven tables."""
    warehouse = Warehouse.copy_of(spark, data_dir, location=location)
    metrics = run_load(warehouse, *read_fetched_pages(spark, data_dir), mode="elt")
    listing_keys = (
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{get_listing_key_column(table) or 'NULL'} AS ref_no",
        )
        for table, df in run_concurrently(spark, warehouse.read, LAYER_BY_TABLE).items()
    )
    table_counts = (
        reduce(DataFrame.union, listing_keys)
        .groupBy("table_name")
        .agg(count("*").alias("stored"), count_distinct("ref_no").alias("listings"))
    )
    tables = create_literal_df(
        spark,
        [
            (table, metrics[table], get_listing_key_column(table))
            for table in LAYER_BY_TABLE
        ],
        struct(table_name=STRING, rows_written=LONG, owner=STRING),
    )
    return tables.join(table_counts, "table_name", "left").selectExpr(
        "table_name",
        "rows_written",
        "nvl(stored, 0) AS rows_after",
        "if(owner IS NULL, NULL, nvl(listings, 0)) AS listings_after",
    )


def etl_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run an ETL load on a warehouse copy and return the snapshots added to silver."""
    warehouse = Warehouse.copy_of(spark, data_dir, location=location)
    parts = warehouse.history("silver_parts")
    previous_max_id = parts.highest_id()
    run_load(warehouse, *read_fetched_pages(spark, data_dir), mode="etl")
    new_snapshots = parts.read(after_id=previous_max_id)
    return with_snapshot_contents(
        warehouse, new_snapshots.select(*SNAPSHOT_KEYS, "url", "title", "make")
    )


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    split: date = date(2026, 7, 6),
) -> DataFrame:
    """Run three incremental loads into a new warehouse and return the metrics for each.

    The first creates the tables and loads the crawls started before ``split`` in ETL mode.
    The second loads the remaining crawls in ELT mode, and the third reruns the second.
    """
    warehouse = Warehouse(spark, location)
    search_pages, detail_pages = read_fetched_pages(spark, data_dir)
    pages_before_split = search_pages.filter(to_date("fetched_at") < lit(split))
    early_crawls = stage(pages_before_split.select("crawl_id").distinct())
    early_pages = search_pages.join(early_crawls, "crawl_id", "left_semi")
    late_pages = search_pages.join(early_crawls, "crawl_id", "left_anti")

    rows = []
    for run_no, (mode, pages) in enumerate(
        [("etl", early_pages), ("elt", late_pages), ("elt", late_pages)], 1
    ):
        metrics = run_load(
            warehouse, pages, detail_pages, mode, create_tables=run_no == 1
        )
        load_counts = [
            metrics[name] for name in ("links_queued", BRONZE_TABLE, *SILVER)
        ]
        silver_rows = sum(metrics[table] for table in SILVER)
        rows.append(
            (run_no, mode, *load_counts, silver_rows, len(metrics.keys() & GOLD.keys()))
        )
    count_columns = [
        "links_queued",
        "bronze_rows",
        "parts_rows",
        "price_rows",
        *CHILD_COUNT_COLUMNS.values(),
    ]
    schema = struct(
        run_no=INT,
        run_mode=STRING,
        **dict.fromkeys(count_columns, LONG),
        silver_rows=LONG,
        gold_refreshed=INT,
    )
    return create_literal_df(spark, rows, schema)
