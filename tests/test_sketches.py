"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from listinglake.analytics import sketches
from tests.support.frames import run_sql


def test_approx_distinct_listings_within_error_bound(spark, large_dir):
    exact = {
        tuple(row.values())[:4]: row["listings"]
        for row in run_sql(
            large_dir,
            """SELECT destination_port, kind,
                if(kind = 'all', NULL, date_trunc(kind, scraped_at)::DATE) AS start,
                count(*), count(DISTINCT ref_no) AS listings
            FROM silver_shipping, unnest(['week', 'month', 'all']) AS kinds(kind) GROUP BY ALL""",
        )
    }
    approx = {
        row[:4]: row[4]
        for row in sketches.approx_distinct_listings(spark, large_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )


def test_approx_price_quantiles_within_rank_error_bound(spark, large_dir):
    prices_by_group = defaultdict(list)
    for row in run_sql(
        large_dir,
        """SELECT date_trunc('month', scraped_at)::DATE AS month, upper(make) AS make, current_price
        FROM silver_parts JOIN silver_prices USING (ref_no, scraped_at)
        WHERE current_price IS NOT NULL ORDER BY current_price""",
    ):
        prices_by_group[row["month"], False, row["make"]].append(row["current_price"])
        prices_by_group[row["month"], True, None].append(row["current_price"])
    quantiles = sketches.approx_price_quantiles(spark, large_dir).collect()
    assert len(quantiles) == len(prices_by_group) * len(sketches.PERCENTILES)
    for quantile in quantiles:
        prices = prices_by_group[quantile[:3]]
        size = quantile.snapshots
        min_rank = bisect_left(prices, quantile.price) + 1
        max_rank = bisect_right(prices, quantile.price)
        assert size == len(prices) and min_rank <= max_rank
        assert (
            min_rank - 0.01 * size - 1
            <= size * quantile.percent_point / 100
            <= max_rank + 0.01 * size + 1
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 1200 IN (1, 2, 4) THEN 'heavy' "
        "WHEN id % 1200 = 5 THEN 'light' ELSE string(id) END AS similar_ref_no"
    )
    similar_df = spark.range(600_000).selectExpr(
        item_expr, "TIMESTAMP'2026-03-04' AS scraped_at"
    )
    frequent = {
        row.similar_ref_no: row
        for row in sketches.find_frequent_recommendations(similar_df).collect()
    }
    assert frequent.keys() == {"third", "heavy"} and frequent["heavy"].slots == 600_000
    assert abs(frequent["third"].approx_count - 200_000) <= 600
    assert abs(frequent["heavy"].approx_count - 1_500) <= 600


def test_approx_most_recommended_per_week_within_error_bound(spark, large_dir):
    approx_by_key = {
        row[:2]: row
        for row in sketches.approx_most_recommended(spark, large_dir).collect()
    }
    for exact in run_sql(
        large_dir,
        """SELECT date_trunc('week', scraped_at)::DATE AS week, similar_ref_no, count(*) AS n,
            sum(n) OVER (PARTITION BY week)::BIGINT AS slots
        FROM silver_similar WHERE similar_ref_no IS NOT NULL GROUP BY 1, 2""",
    ):
        row = approx_by_key.pop((exact["week"], exact["similar_ref_no"]), None)
        share = exact["n"] / exact["slots"]
        if row is None:
            assert share < 0.002
        else:
            assert share >= 0.001 and row.slots == exact["slots"]
            assert abs(row.approx_count - exact["n"]) <= 0.001 * row.slots
    assert not approx_by_key
