WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
)
SELECT ref_no, scraped_at, title, make, people_viewing, p.id IS NOT NULL AS has_price_row,
    current_price, is_bargain
FROM latest LEFT JOIN silver_prices AS p USING (ref_no, scraped_at)
