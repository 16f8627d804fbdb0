WITH matches AS (
    SELECT *, row_number() OVER (ORDER BY current_price, ref_no, scraped_at) AS pos
    FROM silver_parts JOIN silver_prices USING (ref_no, scraped_at)
    WHERE make ILIKE '%korv%' AND item_condition ILIKE '%used%'
        AND current_price BETWEEN 20 AND 2000
)
SELECT pos, total, (total + 19) // 20 AS pages, ref_no, scraped_at,
    title, make, model, item_condition, product_name, model_code, reg_year_month,
    mileage, engine_model, engine_size, fuel, drive, people_viewing,
    (
        SELECT arg_min(image_url, id) FROM silver_images AS i
        WHERE i.ref_no = p.ref_no AND i.scraped_at = p.scraped_at
    ) AS image,
    if(current_price IS NULL, NULL, coalesce(nullif(currency, ''), '$')) AS currency,
    if(current_price IS NULL, NULL, original_price::DOUBLE) AS original_price,
    current_price::DOUBLE AS current_price,
    if(current_price IS NULL, NULL, you_save_amount::DOUBLE) AS you_save_amount,
    if(current_price IS NULL, NULL, you_save_percent) AS you_save_percent,
    if(current_price IS NULL, NULL, coalesce(is_bargain, false)) AS is_bargain_price
FROM (SELECT count(*) AS total FROM matches) LEFT JOIN matches AS p ON pos BETWEEN 21 AND 40
