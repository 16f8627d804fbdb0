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
SELECT ref_no, scraped_at,
    raw_json ->> '$.price.currency' AS currency,
    (raw_json ->> '$.price.original_price')::DECIMAL(12, 2) AS original_price,
    (raw_json ->> '$.price.current_price')::DECIMAL(12, 2) AS current_price,
    (raw_json ->> '$.price.you_save_amount')::DECIMAL(12, 2) AS you_save_amount,
    (raw_json ->> '$.price.you_save_percent')::INT AS you_save_percent,
    (raw_json ->> '$.price.is_bargain_price')::BOOLEAN AS is_bargain
FROM loadable ANTI JOIN silver_prices USING (ref_no, scraped_at)
QUALIFY row_number() OVER (PARTITION BY ref_no, scraped_at ORDER BY source_key) = 1
