WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), loadable AS (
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
), offered AS (
    SELECT ref_no, scraped_at, title, people_viewing, current_price, 'kept' AS outcome,
        NULL AS source_key
    FROM latest LEFT JOIN silver_prices USING (ref_no, scraped_at)
    UNION ALL
    SELECT ref_no, scraped_at, raw_json ->> '$.specifications."Product Name"',
        (raw_json ->> '$.people_viewing_now')::INT,
        (raw_json ->> '$.price.current_price')::DECIMAL(12, 2),
        if(ref_no IN (SELECT ref_no FROM latest), 'updated', 'inserted'), source_key
    FROM loadable
)
SELECT * EXCLUDE (source_key) FROM offered
QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC, source_key NULLS FIRST) = 1
