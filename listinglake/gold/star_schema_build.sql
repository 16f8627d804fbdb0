WITH facts AS (
    SELECT ref_no, scraped_at, 'price' AS fact, current_price FROM silver_prices
    UNION ALL SELECT ref_no, scraped_at, 'listing', NULL FROM silver_parts
    UNION ALL SELECT ref_no, scraped_at, 'quote', NULL FROM silver_shipping
)
SELECT date_trunc('quarter', scraped_at)::DATE AS quarter_start, make, product_name,
    count(*) FILTER (fact = 'listing') AS snapshots, count(*) FILTER (fact = 'price') AS price_rows,
    count(*) FILTER (fact = 'quote') AS quotes, sum(current_price)::DECIMAL(22, 2) AS price_sum
FROM facts LEFT JOIN silver_parts USING (ref_no, scraped_at)
GROUP BY ALL
