WITH months AS (
    SELECT *, date_trunc('month', scraped_at)::DATE AS month_start FROM silver_parts
), ranked AS (
    SELECT month_start, facet,
        row_number() OVER (
            PARTITION BY month_start, facet ORDER BY count(DISTINCT ref_no) DESC, facet_value
        )::INT AS pos,
        facet_value, count(DISTINCT ref_no) AS listings
    FROM (
        SELECT month_start, ref_no, unnest(['make', 'model', 'category']) AS facet,
            upper(unnest([make, make || ' ' || model, product_name])) AS facet_value
        FROM months
    )
    WHERE facet_value IS NOT NULL
    GROUP BY month_start, facet, facet_value
)
SELECT r.*,
    r.listings / (
        SELECT count(DISTINCT ref_no) FROM months AS m WHERE m.month_start = r.month_start
    ) AS market_share,
    p.pos AS previous_pos
FROM ranked AS r LEFT JOIN ranked AS p
    ON p.facet = r.facet AND p.facet_value = r.facet_value
    AND p.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.pos <= 10
