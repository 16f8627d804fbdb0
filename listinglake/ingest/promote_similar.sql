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
    SELECT source_key, (place - 1)::INT AS pos, ref_no AS listing_ref_no, scraped_at,
        item ->> 'ref_no' AS similar_ref_no,
        item ->> 'name' AS item_name,
        item ->> 'url' AS url,
        item ->> 'image' AS image,
        item ->> 'condition' AS item_condition,
        (item ->> 'price')::DECIMAL(12, 2) AS price,
        (item ->> 'original_price')::DECIMAL(12, 2) AS original_price,
        item ->> 'currency' AS currency,
        item ->> 'discount_label' AS discount_label,
        item ->> 'tag' AS tag
    FROM loadable, unnest(json_extract(raw_json, '$.similar_items[*]'))
        WITH ORDINALITY AS items(item, place)
)
SELECT * FROM elements AS e
WHERE NOT EXISTS (
    SELECT 1 FROM silver_similar AS s
    WHERE s.listing_ref_no = e.listing_ref_no AND s.scraped_at = e.scraped_at
        AND s.similar_ref_no IS NOT DISTINCT FROM e.similar_ref_no
)
