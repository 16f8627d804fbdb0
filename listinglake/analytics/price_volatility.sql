WITH steps AS (
    SELECT *, lag(current_price) OVER by_time AS earlier, max(current_price) OVER by_time AS peak
    FROM silver_prices WHERE current_price > 0
    WINDOW by_time AS (PARTITION BY ref_no ORDER BY scraped_at)
)
SELECT ref_no, count(*) AS observations, arg_min(current_price, scraped_at) AS first_price,
    arg_max(current_price, scraped_at) AS last_price,
    count(*) FILTER (current_price > earlier) AS rises,
    count(*) FILTER (current_price < earlier) AS drops,
    stddev_samp(ln(current_price::DOUBLE / earlier)) AS volatility,
    max(1 - current_price::DOUBLE / peak) AS max_drawdown
FROM steps
GROUP BY ref_no HAVING count(*) >= 2
