"""Discover new listings on fetched search pages and build the queue of URLs to fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    posexplode,
    posexplode_outer,
    row_number,
)

from listinglake.functions.dates import scrape_date, scraped_on
from listinglake.functions.markup import (
    Element,
    attribute,
    select_all,
    first,
    select_from_html,
)
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.joins import build_key_selector, salted_join
from listinglake.schemas import INT, LONG, STRING, struct
from listinglake.sources.json_files import read_json_arrays, write_json_arrays
from listinglake.sources.storage import new_output_path, stage
from listinglake.sources.tables import read_table, read_tables, spread
from listinglake.sources.versions import VersionStore

PAGE_LIMIT = 10
SEARCH_PAGE_KEYS = ["crawl_id", "page_no"]
LINK_KEYS_SQL = "crawl_id, page_no, pos"
QUEUE_SCHEMA = struct(
    crawl_id=LONG, queue_pos=INT, page_no=INT, href=STRING, ref_no=STRING
)

# Selectors for search result rows (excluding ads) and the cell containing the listing link.
RESULT_ROW = Element(
    "tr", "list-link-position", class_lacks="list-genuine", whole_classes=True
)
NAME_CELL = Element(None, "td-name", whole_classes=True)


def parse_search_results(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its ``result_rows`` count and ordered ``hrefs``."""
    row_selector = select_all(
        RESULT_ROW, cell=first(NAME_CELL, href=attribute("href", Element("a")))
    )
    parsed = pages.select(
        *SEARCH_PAGE_KEYS, select_from_html("html", rows=row_selector).alias("page")
    )
    return parsed.selectExpr(
        *SEARCH_PAGE_KEYS,
        "bigint(size(page.rows)) AS result_rows",
        "filter(page.rows.cell.href, href -> href <> '') AS hrefs",
    ).dropDuplicates(SEARCH_PAGE_KEYS)


def parse_search_links(pages: DataFrame) -> DataFrame:
    """Return one row per listing link with its zero-based ``pos`` on the page and ``ref_no``."""
    links = parse_search_results(pages).select(
        *SEARCH_PAGE_KEYS, posexplode("hrefs").alias("pos", "href")
    )
    return links.withColumn("ref_no", _ref_no_from_href())


def get_stored_refs(bronze: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``ref_no`` values in bronze, used to avoid refetching."""
    return prepare_skew_join_lookup(
        bronze.filter("ref_no <> ''").select("ref_no").distinct()
    )


def filter_new_links(links: DataFrame, stored_refs: DataFrame) -> DataFrame:
    """Return links whose ``ref_no`` is not in ``stored_refs``, preserving duplicates."""
    new_links = salted_join(
        stage(links), stored_refs, ["ref_no"], LINK_KEYS_SQL, "left_anti"
    )
    return new_links.select(links.columns)


def get_crawled_pages(
    pages: DataFrame, stored_refs: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the pages each crawl reaches, with their new ``links`` and running ``queued`` total.

    A crawl starts at page 1 and stops before a page that is missing or has no results, after a page
    with no new links, or at ``page_limit``. The limit also bounds each window partition's size.
    """
    if page_limit < 0:
        raise ValueError(f"The page limit cannot be negative: {page_limit}.")
    results = parse_search_results(pages.filter(col("page_no").between(1, page_limit)))
    links = results.select(
        *SEARCH_PAGE_KEYS, "result_rows", posexplode_outer("hrefs").alias("pos", "href")
    ).withColumn("ref_no", _ref_no_from_href())
    new_link_sql = (
        "if(href IS NOT NULL AND known IS NULL, struct(pos, href, ref_no), NULL)"
    )
    known_flags = stored_refs.selectExpr("ref_no", "true AS known")
    links_per_page = (
        salted_join(stage(links), known_flags, ["ref_no"], LINK_KEYS_SQL, "left")
        .groupBy(*SEARCH_PAGE_KEYS, "result_rows")
        .agg(expr(f"sort_array(collect_list({new_link_sql})) AS links"))
        .withColumn("new_links", expr("bigint(size(links))"))
    )
    crawl_window = Window.partitionBy("crawl_id").orderBy("page_no")
    preceding_window = crawl_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        links_per_page.withColumns(
            {
                "queued": F.sum("new_links").over(crawl_window),
                "pages_read": row_number().over(crawl_window),
                "dry_pages": count_if(expr("new_links = 0")).over(preceding_window),
            }
        )
        .filter("pages_read = page_no AND dry_pages = 0 AND result_rows > 0")
        .select(*SEARCH_PAGE_KEYS, "result_rows", "new_links", "queued", "links")
    )


def build_url_queue(
    pages: DataFrame, stored_refs: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the new links each crawl finds before stopping, numbered from 0 in discovery order."""
    links = get_crawled_pages(pages, stored_refs, page_limit).selectExpr(
        *SEARCH_PAGE_KEYS,
        "queued - new_links AS earlier",
        "posexplode(links) AS (pos, link)",
    )
    return links.selectExpr(
        "crawl_id",
        "int(earlier + pos) AS queue_pos",
        "page_no",
        "link.href",
        "link.ref_no",
    )


def write_queue(queue: DataFrame, location: str) -> int:
    """Write the fetch queue as JSON, replacing any previous version, and return its row count."""
    with VersionStore(queue.sparkSession, location).writing() as path:
        return write_json_arrays(queue, path)


def read_queue(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of the queue from ``location``."""
    return read_json_arrays(spark, VersionStore(spark, location).latest(), QUEUE_SCHEMA)


def filter_queued_pages(pages: DataFrame, queue: DataFrame) -> DataFrame:
    """Return detail pages whose URL is in the queue, ignoring duplicate queue entries.

    Matching dates are collected first, using only URLs and timestamps, to avoid scanning HTML
    from other dates. HTML for URLs outside the queue is not shuffled.
    """
    filter_queued = build_key_selector(queue.selectExpr("href AS url").distinct())
    dates = (
        filter_queued(pages.select("url", "scraped_at"))
        .select(scrape_date())
        .distinct()
        .collect()
    )
    return filter_queued(pages.filter(scraped_on([day for (day,) in dates])))


def _ref_no_from_href() -> Column:
    return expr("substring_index(trim(TRAILING '/' FROM href), '/', -1)")


def _read_pages_and_known_refs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages, bronze = read_tables(spark, data_dir, "search_pages", "bronze_listings")
    return spread(pages), get_stored_refs(bronze)


def extract_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all listing links from fetched search pages, with no page limit or early stop."""
    return parse_search_links(spread(read_table(spark, data_dir, "search_pages")))


def known_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference numbers already in bronze, which the fetcher can skip."""
    return get_stored_refs(read_table(spark, data_dir, "bronze_listings"))


def new_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search page links to listings not in bronze (the backlog for a full recrawl)."""
    pages, stored_refs = _read_pages_and_known_refs(spark, data_dir)
    return filter_new_links(parse_search_links(pages), stored_refs)


def discovery_progress(
    spark: SparkSession, data_dir: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return result, new link and queued counts per crawl and page, until the crawl stops."""
    return get_crawled_pages(
        *_read_pages_and_known_refs(spark, data_dir), page_limit
    ).drop("links")


def discover_new_listings(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    page_limit: int = PAGE_LIMIT,
) -> DataFrame:
    """Write the queue of pending listing URLs as JSON and return it."""
    location = location or new_output_path(spark, "queue")
    write_queue(
        build_url_queue(*_read_pages_and_known_refs(spark, data_dir), page_limit),
        location,
    )
    return read_queue(spark, location)


def page_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extraction input: queued detail pages that were fetched, with their size in bytes."""
    queue = build_url_queue(*_read_pages_and_known_refs(spark, data_dir))
    fetched_pages = read_table(spark, data_dir, "detail_pages").filter(
        "html IS NOT NULL"
    )
    page_sizes = fetched_pages.selectExpr(
        "url", "scraped_at", "octet_length(html) AS html_bytes"
    )
    return filter_queued_pages(page_sizes, queue).distinct()
