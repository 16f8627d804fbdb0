WITH bands AS (
    SELECT date_trunc('month', scraped_at)::DATE AS month_start,
        if(original_price > current_price,
            ((original_price - current_price) * 1000)::BIGINT
                // (original_price * 100)::BIGINT * 10,
            -1)::INT AS band,
        count(*) AS snapshots, count(DISTINCT ref_no) AS listings,
        count(*) FILTER (is_bargain) AS bargains
    FROM silver_prices WHERE current_price > 0 GROUP BY ALL
)
SELECT *, snapshots / sum(snapshots) OVER (PARTITION BY month_start) AS month_share FROM bands
