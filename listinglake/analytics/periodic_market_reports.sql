WITH seen AS (
    SELECT *, scraped_at = min(scraped_at) OVER (PARTITION BY ref_no) AS is_debut,
        unnest(['day', 'week', 'month']) AS period_kind
    FROM silver_parts LEFT JOIN silver_prices USING (ref_no, scraped_at)
)
SELECT period_kind, date_trunc(period_kind, scraped_at)::DATE AS period_start, upper(make) AS make,
    count(*) AS snapshots, count(DISTINCT ref_no) AS listings,
    count(*) FILTER (is_debut) AS new_listings, count(*) FILTER (is_bargain) AS bargains,
    avg(current_price) AS avg_price, median(current_price::DOUBLE) AS median_price
FROM seen
GROUP BY 1, 2, 3
