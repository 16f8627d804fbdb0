SELECT ref_no, scraped_at, attribute_name, lag(scraped_at) OVER by_time AS previous_at,
    lag(new_value) OVER by_time AS old_value, new_value
FROM silver_parts UNPIVOT INCLUDE NULLS (new_value FOR attribute_name IN (
    title, item_condition, make, model, product_name, model_code, reg_year_month, mileage,
    engine_model, engine_size, fuel, drive, transmission, genuine_parts_no, description
))
WINDOW by_time AS (PARTITION BY ref_no, attribute_name ORDER BY scraped_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
