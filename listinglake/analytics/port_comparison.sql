WITH lowest AS (
    SELECT ref_no, scraped_at, freight_method, destination_port AS port, min(price) AS price
    FROM silver_shipping WHERE price > 0 GROUP BY ALL
)
SELECT freight_method, a.port AS port_a, b.port AS port_b, count(*) AS snapshots,
    count(*) FILTER (a.price < b.price) AS a_cheaper,
    count(*) FILTER (b.price < a.price) AS b_cheaper,
    median(b.price::DOUBLE / a.price) AS median_ratio
FROM lowest AS a JOIN lowest AS b USING (ref_no, scraped_at, freight_method)
WHERE a.port < b.port
GROUP BY ALL
