SELECT listing_ref_no,
    row_number() OVER (PARTITION BY listing_ref_no ORDER BY price NULLS LAST, id) - 1 AS pos,
    similar_ref_no, item_name, url, image, item_condition, price::DOUBLE AS price,
    original_price::DOUBLE AS original_price, coalesce(nullif(currency, ''), '$') AS currency,
    discount_label, tag
FROM silver_similar
