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
)
SELECT ref_no, scraped_at, reg_year, reg_month, mileage_km, engine_cc FROM measured
