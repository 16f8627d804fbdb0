"""Tests for discovering new listings on search pages. All HTML in this module is synthetic."""

from collections import Counter

import pytest

from listinglake.ingest import discovery
from tests.support.frames import (
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    stored,
    table,
)
from tests.support.plain_pages import extract_result_links
from tests.support.plain_warehouse import ReferenceWarehouse, crawl, extract_ref_no


def make_results_html(*hrefs):
    row_template = (
        '<tr class="list-link-position"><td class="td-name"><a href="{}">part</a>'
    )
    return "<table>" + "".join(map(row_template.format, hrefs)) + "</table>"


def test_links_match_reference_parser(spark, data_dir):
    pages = {
        (p["crawl_id"], p["page_no"]): p["html"]
        for p in stored(data_dir, "search_pages")
    }
    links = [
        {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "pos": pos,
            "href": href,
            "ref_no": extract_ref_no(href),
        }
        for (crawl_id, page_no), html in pages.items()
        for pos, href in enumerate(filter(None, extract_result_links(html)))
    ]
    assert_same_rows(discovery.extract_search_links(spark, data_dir), links)
    known_refs = ReferenceWarehouse(data_dir).known()
    new_links = [link for link in links if link["ref_no"] not in known_refs]
    assert_same_rows(discovery.new_listing_urls(spark, data_dir), new_links)


def test_queue_and_progress_match_reference_crawl(spark, data_dir):
    queue, progress, queue_sizes = [], [], Counter()
    known_refs = ReferenceWarehouse(data_dir).known()
    for crawl_id, page_no, row_count, new_hrefs in crawl(
        stored(data_dir, "search_pages"), known_refs
    ):
        page_key = {"crawl_id": crawl_id, "page_no": page_no}
        for href in new_hrefs:
            queue.append(
                page_key
                | {
                    "queue_pos": queue_sizes[crawl_id],
                    "href": href,
                    "ref_no": extract_ref_no(href),
                }
            )
            queue_sizes[crawl_id] += 1
        progress.append(
            page_key
            | {
                "result_rows": row_count,
                "new_links": len(new_hrefs),
                "queued": queue_sizes[crawl_id],
            }
        )
    assert_same_rows(discovery.discover_new_listings(spark, data_dir), queue)
    assert_same_rows(discovery.discovery_progress(spark, data_dir), progress)

    hrefs = {link["href"] for link in queue}
    fetched = {
        (page["url"], page["scraped_at"], len(page["html"].encode()))
        for page in stored(data_dir, "detail_pages")
        if page["url"] in hrefs and page["html"] is not None
    }
    assert sorted(
        map(tuple, discovery.page_source(spark, data_dir).collect())
    ) == sorted(fetched)


def test_crawl_stop_conditions(spark):
    first_html = make_results_html("/a/N1//", "", "/a/N1//", "/a/OLD")
    next_html = make_results_html("/a/N2/?x=1")
    crawls = {
        "nothing new": {1: first_html, 2: make_results_html("/a/OLD"), 3: next_html},
        "missing page": {1: first_html, 3: next_html},
        "failed fetch": {1: first_html, 2: None, 3: next_html},
        "no results": {1: first_html, 2: make_results_html(), 3: next_html},
        "no first page": {2: next_html},
        "page limit": {
            0: next_html,
            1: first_html,
            2: next_html,
            3: next_html,
            4: next_html,
        },
    }
    pages = [
        {
            "crawl_id": crawl_id,
            "page_no": page_no,
            "url": "u",
            "fetched_at": make_timestamp(),
            "html": html,
        }
        for crawl_id, pages in enumerate(crawls.values())
        for page_no, html in pages.items()
    ]
    bronze_df = table(
        spark, "bronze_listings", [{"ref_no": "OLD"}, {"ref_no": "OLD"}, {}]
    )
    crawled_df = discovery.get_crawled_pages(
        table(spark, "search_pages", pages * 2),
        discovery.get_stored_refs(bronze_df),
        page_limit=3,
    )
    rows = collect_dicts(crawled_df.orderBy("crawl_id", "page_no"))
    queue_sizes = {
        name: [r["queued"] for r in rows if r["crawl_id"] == n]
        for n, name in enumerate(crawls)
    }
    assert queue_sizes == {
        "nothing new": [2, 2],
        "missing page": [2],
        "failed fetch": [2],
        "no results": [2],
        "no first page": [],
        "page limit": [2, 3, 4],
    }
    assert rows[0]["result_rows"] == 4
    assert [link["ref_no"] for link in rows[0]["links"] + rows[-1]["links"]] == [
        "N1",
        "N1",
        "?x=1",
    ]


def test_new_queue_overwrites_previous_even_when_empty(spark, tiny_dir, location):
    assert discovery.discover_new_listings(spark, tiny_dir, location).count() > 0
    assert (
        discovery.discover_new_listings(spark, tiny_dir, location, page_limit=0).count()
        == 0
    )
    with pytest.raises(ValueError, match="page limit"):
        discovery.discover_new_listings(spark, tiny_dir, location, page_limit=-1)
