WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
)
SELECT ref_no, scraped_at, url,
    title, make, model, item_condition, product_name, model_code, reg_year_month,
    mileage, engine_model, engine_size, fuel, drive, people_viewing,
    transmission, genuine_parts_no, description,
    if(current_price IS NULL, NULL, coalesce(nullif(currency, ''), '$')) AS currency,
    if(current_price IS NULL, NULL, original_price::DOUBLE) AS original_price,
    current_price::DOUBLE AS current_price,
    if(current_price IS NULL, NULL, you_save_amount::DOUBLE) AS you_save_amount,
    if(current_price IS NULL, NULL, you_save_percent) AS you_save_percent,
    if(current_price IS NULL, NULL, coalesce(is_bargain, false)) AS is_bargain_price
FROM latest LEFT JOIN silver_prices USING (ref_no, scraped_at)
