SELECT raw_json ->> '$.url' AS url, (raw_json ->> '$.scraped_at')::TIMESTAMPTZ AS scraped_at,
    raw_json ->> '$.ref_no' AS ref_no, raw_json ->> '$.description' AS description,
    (raw_json ->> '$.price.current_price')::DOUBLE AS current_price,
    len(json_keys(raw_json, '$.specifications'))::INT AS spec_count,
    json_array_length(raw_json, '$.images')::INT AS image_count,
    json_array_length(raw_json, '$.shipping.options')::INT AS shipping_count,
    json_array_length(raw_json, '$.similar_items')::INT AS similar_count,
    json_array_length(raw_json, '$.reviews.reviews')::INT AS review_count
FROM bronze_listings
