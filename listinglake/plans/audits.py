"""Backlog audits for unfetched URLs and bronze records not promoted to silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from listinglake.functions.dates import scrape_date
from listinglake.ingest.bronze import BRONZE_TABLE, parse_bronze_records
from listinglake.ingest.discovery import get_stored_refs, build_url_queue
from listinglake.ingest.extraction import NON_WHITESPACE
from listinglake.ingest.silver import SILVER_TABLES, rejection_reason
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.sources.storage import checkpoint
from listinglake.sources.tables import read_table, read_tables, spread

PROMOTION_STATES = ("unloadable", "waiting", "half_loaded", "loaded")


def compute_queue_coverage(queue: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each crawl's distinct queued URLs by fetch status; any non-blank page counts as fetched."""
    has_page = count_if(col("html").rlike(NON_WHITESPACE)) > 0
    fetch_status = pages.groupBy(col("url").alias("href")).agg(
        has_page.alias("has_page")
    )
    return (
        queue.select("crawl_id", "href")
        .distinct()
        .join(prepare_skew_join_lookup(fetch_status), "href", "left")
        .groupBy("crawl_id")
        .agg(
            expr("count(*) AS urls"),
            expr("count_if(has_page) AS fetched"),
            expr("count_if(NOT has_page) AS failed"),
            expr("count_if(has_page IS NULL) AS never_fetched"),
        )
    )


def count_promotion_states(
    bronze: DataFrame, silver: dict[str, DataFrame]
) -> DataFrame:
    """Count bronze records by scrape date and silver promotion state."""
    records = checkpoint(
        parse_bronze_records(bronze).withColumn("reason", rejection_reason())
    )
    loadable = records.filter("reason IS NULL")
    tables = SILVER_TABLES.values()
    missing_keys = (
        t.missing_rows(loadable, silver[t.name]).select("source_key") for t in tables
    )
    missing_counts = reduce(DataFrame.union, missing_keys).groupBy("source_key").count()
    expected_count_sql = " + ".join(
        f"nvl(array_size({t.elements}), 0)" if t.elements else "1" for t in tables
    )
    state_sql = (
        "CASE WHEN reason IS NOT NULL THEN 'unloadable' WHEN count IS NULL THEN 'loaded' "
        "WHEN count = due THEN 'waiting' ELSE 'half_loaded' END"
    )
    return (
        records.selectExpr(
            "source_key", "scraped_at", "reason", f"{expected_count_sql} AS due"
        )
        .join(missing_counts, "source_key", "left")
        .withColumn("state", expr(state_sql))
        .groupBy(scrape_date().alias("scrape_date"))
        .agg(
            *(
                expr(f"count_if(state = '{name}') AS {name}")
                for name in PROMOTION_STATES
            )
        )
    )


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of fetched, failed and pending URLs in each crawl's queue."""
    search_pages, detail_pages, bronze = read_tables(
        spark, data_dir, "search_pages", "detail_pages", BRONZE_TABLE
    )
    return compute_queue_coverage(
        build_url_queue(spread(search_pages), get_stored_refs(bronze)), detail_pages
    )


def promotion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, partially loaded, waiting and unloadable bronze record counts per date."""
    silver = {name: read_table(spark, data_dir, name) for name in SILVER_TABLES}
    return count_promotion_states(
        spread(read_table(spark, data_dir, BRONZE_TABLE)), silver
    )
