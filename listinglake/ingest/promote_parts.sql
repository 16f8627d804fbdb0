WITH loadable AS (
    SELECT * FROM bronze_listings
    WHERE ref_no IS NOT NULL AND NOT EXISTS (
        SELECT 1
        FROM unnest(
            json_extract_string(raw_json, [
                '$.price.original_price', '$.price.discount_price',
                '$.price.current_price', '$.price.you_save_amount'
            ])
            || json_extract_string(raw_json, '$.shipping.options[*].price')
            || json_extract_string(raw_json, '$.similar_items[*].price')
            || json_extract_string(raw_json, '$.similar_items[*].original_price')
        ) AS amounts(amount)
        WHERE abs(amount::DOUBLE) >= 9999999999.995
    )
)
SELECT ref_no, scraped_at, url,
    raw_json ->> '$.specifications."Product Name"' AS title,
    nullif(raw_json ->> '$.specifications."Condition"', '-') AS item_condition,
    nullif(raw_json ->> '$.specifications."Make"', '-') AS make,
    nullif(raw_json ->> '$.specifications."Model"', '-') AS model,
    nullif(raw_json ->> '$.specifications."Product Name"', '-') AS product_name,
    nullif(raw_json ->> '$.specifications."Model Code"', '-') AS model_code,
    nullif(raw_json ->> '$.specifications."Reg. Year/month"', '-') AS reg_year_month,
    nullif(raw_json ->> '$.specifications."Mileage"', '-') AS mileage,
    nullif(raw_json ->> '$.specifications."Engine Model"', '-') AS engine_model,
    nullif(raw_json ->> '$.specifications."Engine Size"', '-') AS engine_size,
    nullif(raw_json ->> '$.specifications."Fuel"', '-') AS fuel,
    nullif(raw_json ->> '$.specifications."Drive"', '-') AS drive,
    nullif(raw_json ->> '$.specifications."Mission Type"', '-') AS transmission,
    nullif(raw_json ->> '$.specifications."Genuine Parts No."', '-') AS genuine_parts_no,
    raw_json ->> '$.description' AS description,
    (raw_json ->> '$.people_viewing_now')::INT AS people_viewing
FROM loadable ANTI JOIN silver_parts USING (ref_no, scraped_at)
QUALIFY row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) = 1
