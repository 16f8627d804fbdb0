WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
)
SELECT (3 - bit_count(grouping(make, model, item_condition)))::INT AS detail_level,
    make, model, item_condition, count(*) AS listings, count(current_price) AS priced,
    avg(current_price) AS avg_price, median(current_price::DOUBLE) AS median_price
FROM (
    SELECT upper(make) AS make, upper(model) AS model, upper(item_condition) AS item_condition,
        current_price
    FROM latest LEFT JOIN silver_prices USING (ref_no, scraped_at)
)
GROUP BY ROLLUP (make, model, item_condition)
HAVING count(*) > 0
