SELECT ref_no, destination_port, scraped_at, freight_method,
    coalesce(nullif(s.currency, ''), '$') AS currency, current_price AS item_price,
    price AS freight_price, current_price + price AS landed_price,
    price::DOUBLE / (current_price + price) AS freight_share
FROM silver_shipping AS s JOIN silver_prices AS p USING (ref_no, scraped_at)
WHERE destination_port IS NOT NULL AND price >= 0 AND current_price > 0
    AND coalesce(nullif(s.currency, ''), '$') = coalesce(nullif(p.currency, ''), '$')
QUALIFY row_number() OVER (
    PARTITION BY ref_no, destination_port ORDER BY scraped_at DESC, price, s.id
) = 1
