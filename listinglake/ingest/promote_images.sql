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
), elements AS (
    SELECT source_key, (place - 1)::INT AS pos, ref_no, scraped_at,
        item ->> '$' AS image_url
    FROM loadable, unnest(json_extract(raw_json, '$.images[*]'))
        WITH ORDINALITY AS items(item, place)
)
SELECT * FROM elements AS e
WHERE NOT EXISTS (
    SELECT 1 FROM silver_images AS s
    WHERE s.ref_no = e.ref_no AND s.scraped_at = e.scraped_at
        AND s.image_url IS NOT DISTINCT FROM e.image_url
)
