WITH latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), aged AS (
    SELECT product_name, ln(current_price) AS level,
        year(scraped_at) - try_cast(regexp_extract(reg_year_month, '^\d{4}') AS INT) AS age
    FROM latest JOIN silver_prices USING (ref_no, scraped_at)
    WHERE product_name IS NOT NULL AND current_price > 0
)
SELECT product_name, count(*) AS listings, avg(age) AS avg_age,
    exp(regr_intercept(level, age)) AS price_when_new,
    exp(regr_slope(level, age)) AS yearly_retention
FROM aged WHERE age >= 0
GROUP BY product_name HAVING count(DISTINCT age) >= 2
