WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), registered AS (
    SELECT upper(make) AS make, upper(model) AS model, upper(model_code) AS model_code, scraped_at,
        trim(translate(reg_year_month, '０１２３４５６７８９', '0123456789'), ' ') AS reg,
        if(reg SIMILAR TO '\d{4}(/-|/0?[1-9]|/1[012])?', reg[:4]::INT, NULL) AS reg_year
    FROM latest
)
SELECT make, model, model_code,
    row_number() OVER (
        PARTITION BY make, model ORDER BY min(reg_year), max(reg_year), model_code
    )::INT AS generation_no,
    min(reg_year) AS first_year, max(reg_year) AS last_year, count(*) AS listings
FROM registered
WHERE make || model || model_code IS NOT NULL AND reg_year <= year(scraped_at)
GROUP BY make, model, model_code
