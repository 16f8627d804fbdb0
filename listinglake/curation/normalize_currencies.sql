WITH rated AS (
    SELECT p.*, if(p.currency = '$', NULL, rate_date) AS rate_date,
        if(p.currency = '$', 1, usd_rate)::DECIMAL(12, 6) AS usd_rate
    FROM (
        SELECT * REPLACE (coalesce(nullif(currency, ''), '$') AS currency) FROM silver_prices
    ) AS p
    ASOF LEFT JOIN (SELECT * FROM currency_rates WHERE usd_rate IS NOT NULL) AS r
        ON p.currency = r.currency AND p.scraped_at::DATE >= r.rate_date
)
SELECT ref_no, scraped_at, currency, rate_date, usd_rate,
    round(current_price::DECIMAL(20, 2) * usd_rate, 2)::DECIMAL(18, 2) AS current_usd,
    round(original_price::DECIMAL(20, 2) * usd_rate, 2)::DECIMAL(18, 2) AS original_usd,
    if(original_price > current_price AND current_price > 0,
        (original_price - current_price)::DOUBLE / original_price, NULL) AS discount_ratio
FROM rated
