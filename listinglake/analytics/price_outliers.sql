WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), offers AS (
    SELECT ref_no, product_name, current_price
    FROM latest JOIN silver_prices USING (ref_no, scraped_at)
    WHERE product_name IS NOT NULL AND current_price > 0
), fences AS (
    SELECT product_name, count(*) AS peers,
        quantile_cont(ln(current_price), 0.25) AS q1, quantile_cont(ln(current_price), 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM offers GROUP BY product_name HAVING count(*) >= 8
)
SELECT ref_no, product_name, current_price, if(ln(current_price) < low, 'low', 'high') AS side,
    exp(low) AS low_fence, exp(high) AS high_fence, peers
FROM offers JOIN fences USING (product_name)
WHERE ln(current_price) NOT BETWEEN low AND high
