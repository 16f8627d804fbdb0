"""Check the audit jobs against a row-by-row reference implementation."""

from collections import Counter, defaultdict

from listinglake.plans import audits
from tests.support.frames import collect_dicts, stored
from tests.support.plain_warehouse import (
    ROW_KEY_SPECS,
    ReferenceWarehouse,
    crawl,
    is_loadable,
)


def count_by_key(df, key):
    counts = {
        (row[key], name): n
        for row in collect_dicts(df)
        for name, n in row.items()
        if name != key
    }
    return +Counter(counts)


def test_fetch_coverage(spark, data_dir):
    bodies = defaultdict(str)
    for page in stored(data_dir, "detail_pages"):
        bodies[page["url"]] += (page["html"] or "").strip()
    crawled = crawl(
        stored(data_dir, "search_pages"), ReferenceWarehouse(data_dir).known()
    )
    expected = Counter()
    for crawl_id, href in {
        (crawl_id, href) for crawl_id, *_, hrefs in crawled for href in hrefs
    }:
        status = (
            "never_fetched"
            if href not in bodies
            else "fetched" if bodies[href] else "failed"
        )
        expected.update([(crawl_id, "urls"), (crawl_id, status)])
    assert count_by_key(audits.fetch_coverage(spark, data_dir), "crawl_id") == expected


def test_promotion_backlog(spark, large_dir):
    reference = ReferenceWarehouse(large_dir)
    expected = Counter()
    for record in reference.bronze.values():
        in_silver = [
            (record["ref_no"], record["scraped_at"], row_key) in reference.silver[name]
            for name, (_, get_row_keys) in ROW_KEY_SPECS.items()
            for row_key in get_row_keys(record)
        ]
        state = (
            "loaded"
            if all(in_silver)
            else "half_loaded" if any(in_silver) else "waiting"
        )
        expected[
            record["scraped_at"].date(), state if is_loadable(record) else "unloadable"
        ] += 1
    assert {state for _, state in expected} == set(audits.PROMOTION_STATES)
    assert (
        count_by_key(audits.promotion_backlog(spark, large_dir), "scrape_date")
        == expected
    )
