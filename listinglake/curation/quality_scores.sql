WITH checked AS (
    SELECT *,
        p.id IS NULL AS missing_parts_row,
        q.id IS NULL AS missing_price_row,
        current_price <= 0 AS price_not_positive,
        try_cast(regexp_extract(reg_year_month, '^\d{4}') AS INT) > year(scraped_at) AS future_year,
        original_price < current_price AS original_below_current,
        abs(original_price - current_price - you_save_amount) > 0.01 AS saving_mismatch,
        original_price > 0 AND 100 * (original_price - current_price)
            NOT BETWEEN (you_save_percent - 1) * original_price
            AND (you_save_percent + 1) * original_price AS percent_mismatch
    FROM silver_parts AS p FULL JOIN silver_prices AS q USING (ref_no, scraped_at)
)
SELECT scraped_at::DATE AS scrape_date, count(*) AS snapshots,
    (count(nullif(title, '')) + count(nullif(make, '')) + count(nullif(model, ''))
        + count(nullif(item_condition, '')) + count(nullif(genuine_parts_no, ''))
        + count(current_price)) / (6 * count(*)) AS completeness,
    avg(((price_not_positive OR future_year) IS NOT TRUE)::INT) AS accuracy,
    avg(((missing_parts_row OR missing_price_row OR original_below_current OR saving_mismatch
        OR percent_mismatch) IS NOT TRUE)::INT) AS consistency
FROM checked
GROUP BY ALL
