WITH samples AS (
    SELECT 'current_price' AS feature_name, scraped_at, current_price::DOUBLE AS x
    FROM silver_prices
    UNION ALL SELECT 'you_save_percent', scraped_at, you_save_percent FROM silver_prices
    UNION ALL SELECT 'people_viewing', scraped_at, people_viewing FROM silver_parts
    UNION ALL SELECT 'shipping_price', scraped_at, price FROM silver_shipping
), months AS (
    SELECT feature_name, date_trunc('month', scraped_at)::DATE AS month_start, list(x) AS xs
    FROM samples WHERE x IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT m.feature_name, m.month_start, len(m.xs) AS value_count, len(p.xs) AS previous_count,
        list_max([
            abs(len([a FOR a IN m.xs IF a <= x]) / len(m.xs)
                - len([b FOR b IN p.xs IF b <= x]) / len(p.xs))
            FOR x IN list_distinct(m.xs || p.xs)
        ]) AS ks_distance
    FROM months AS m JOIN months AS p
        ON m.feature_name = p.feature_name AND m.month_start = p.month_start + INTERVAL 1 MONTH
)
SELECT *,
    ks_distance > 1.358 * sqrt((value_count + previous_count) / (value_count * previous_count))
        AS drifted
FROM compared
