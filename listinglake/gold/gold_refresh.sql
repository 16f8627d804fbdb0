SELECT 'gold_daily_price_summary' AS report_name, count(*) AS row_count,
    coalesce(sum(current_price), 0)::DECIMAL(22, 2) AS check_sum
FROM silver_prices
UNION ALL
SELECT 'gold_shipping_cost_by_port', count(DISTINCT (destination_port, freight_method)), count(*)
FROM silver_shipping
UNION ALL
SELECT 'gold_shipping_summary', count(DISTINCT ref_no),
    count(DISTINCT (ref_no, destination_port)) FILTER (destination_port IS NOT NULL)
FROM silver_shipping
UNION ALL
SELECT 'gold_parts_summary', count(*), coalesce(sum(photos), 0)::BIGINT
FROM (
    SELECT DISTINCT ref_no, title, make, model, product_name, model_code, reg_year_month,
        mileage, engine_model, engine_size, fuel, drive, transmission, genuine_parts_no
    FROM silver_parts
) LEFT JOIN (SELECT ref_no, count(*) AS photos FROM silver_images GROUP BY ALL) USING (ref_no)
