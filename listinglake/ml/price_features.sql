WITH tidied AS (
    SELECT *,
        trim(translate(reg_year_month, '０１２３４５６７８９', '0123456789'), ' ') AS reg,
        lower(trim(translate(mileage, '０１２３４５６７８９', '0123456789'), ' ')) AS driven,
        lower(trim(translate(engine_size, '０１２３４５６７８９', '0123456789'), ' ')) AS engine
    FROM silver_parts
), measured AS (
    SELECT *,
        if(reg SIMILAR TO '\d{4}(/-|/0?[1-9]|/1[012])?', reg[:4]::INT, NULL) AS reg_year,
        if(reg SIMILAR TO '\d{4}/(0?[1-9]|1[012])', reg[6:]::INT, NULL) AS reg_month,
        try_cast(round(
            try_cast(
                replace(regexp_extract(driven, '^([\d,]+) *(km|miles)?$', 1), ',', '') AS BIGINT
            )
            * if(driven LIKE '%miles', 1.609344, 1)
        ) AS INT) AS mileage_km,
        CASE
            WHEN engine SIMILAR TO '[\d,]+ *cc'
                THEN try_cast(regexp_replace(engine, '\D', '', 'g') AS INT)
            WHEN engine SIMILAR TO '\d+(\.\d+)? *l'
                THEN try_cast(round(try_cast(rtrim(engine, ' l') AS DECIMAL(30, 12)) * 1000) AS INT)
        END AS engine_cc
    FROM tidied
), offers AS (
    SELECT * FROM measured JOIN silver_prices USING (ref_no, scraped_at) WHERE current_price > 0
)
SELECT ref_no, scraped_at, current_price,
    if(reg_year <= year(scraped_at), year(scraped_at) - reg_year, NULL)::INT AS vehicle_age,
    mileage_km,
    if(original_price > current_price,
        (original_price - current_price)::DOUBLE / original_price, 0) AS discount_ratio,
    (
        SELECT min(price)::DOUBLE FROM silver_shipping AS s
        WHERE s.ref_no = o.ref_no AND s.scraped_at = o.scraped_at
    ) / current_price AS shipping_ratio,
    (scraped_at::DATE - (
        SELECT min(p.scraped_at)::DATE FROM silver_parts AS p WHERE p.ref_no = o.ref_no
    ))::INT AS days_listed,
    (
        SELECT avg(m.current_price) FROM offers AS m
        WHERE m.product_name = o.product_name AND m.ref_no <> o.ref_no
            AND o.scraped_at::DATE - m.scraped_at::DATE BETWEEN 1 AND 28
    ) AS market_price
FROM offers AS o
