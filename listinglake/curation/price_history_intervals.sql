WITH marked AS (
    SELECT *, (currency, current_price, original_price) IS DISTINCT FROM
        lag((currency, current_price, original_price)) OVER by_time AS changed
    FROM (SELECT * REPLACE (coalesce(nullif(currency, ''), '$') AS currency) FROM silver_prices)
    WINDOW by_time AS (PARTITION BY ref_no ORDER BY scraped_at)
), versioned AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY ref_no ORDER BY scraped_at)::INT AS version_no
    FROM marked
)
SELECT ref_no, version_no, currency, current_price, original_price, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY ref_no ORDER BY version_no) AS valid_to,
    count(*) AS snapshots
FROM versioned
GROUP BY ref_no, version_no, currency, current_price, original_price
