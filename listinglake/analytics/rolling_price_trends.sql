WITH offers AS (
    SELECT product_name, ref_no, scraped_at, scraped_at::DATE AS day, current_price
    FROM silver_parts JOIN silver_prices USING (ref_no, scraped_at)
    WHERE product_name IS NOT NULL AND current_price > 0
), standing AS (
    SELECT product_name, trend_date, arg_max(current_price, scraped_at) AS current_price
    FROM (SELECT DISTINCT product_name, day AS trend_date FROM offers)
    JOIN offers USING (product_name)
    WHERE trend_date - day BETWEEN 0 AND 27
    GROUP BY product_name, trend_date, ref_no
)
SELECT product_name, trend_date, count(*) AS listings,
    avg(current_price) AS avg_price, median(current_price::DOUBLE) AS median_price
FROM standing
GROUP BY ALL
