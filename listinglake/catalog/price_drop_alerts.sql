WITH searches AS (
    SELECT
        * REPLACE (coalesce(page_no, 1)::BIGINT AS page_no, coalesce(page_size, 20) AS page_size),
        coalesce(page_no < 1 OR page_size NOT BETWEEN 1 AND 100 OR min_price < 0 OR max_price < 0
            OR isnan(min_price) OR isnan(max_price), false) AS refused
    FROM saved_searches
), matches AS (
    SELECT search_id, sort_by, page_no, page_size,
        ref_no, scraped_at, title, people_viewing, current_price
    FROM silver_parts AS p LEFT JOIN silver_prices USING (ref_no, scraped_at)
    JOIN searches AS s ON NOT refused
        AND (coalesce(s.make, '') = ''
            OR lower(p.make) LIKE '%' || lower(s.make) || '%' ESCAPE '\')
        AND (coalesce(s.model, '') = ''
            OR lower(p.model) LIKE '%' || lower(s.model) || '%' ESCAPE '\')
        AND (coalesce(s.item_condition, '') = ''
            OR lower(p.item_condition) LIKE '%' || lower(s.item_condition) || '%' ESCAPE '\')
        AND (coalesce(s.category, '') = ''
            OR lower(p.title) LIKE '%' || lower(s.category) || '%' ESCAPE '\')
        AND (coalesce(s.subcategory, '') = ''
            OR lower(p.title) LIKE '%' || lower(s.subcategory) || '%' ESCAPE '\')
        AND (min_price IS NULL OR current_price >= min_price)
        AND (max_price IS NULL OR current_price <= max_price)
), drops AS (
    SELECT ref_no, scraped_at,
        lag(current_price) OVER (PARTITION BY ref_no ORDER BY scraped_at) AS previous_price
    FROM silver_prices WHERE current_price > 0
    QUALIFY current_price <= 0.95 * previous_price
)
SELECT search_id, ref_no, scraped_at, previous_price, current_price,
    100 * (previous_price - current_price)::DOUBLE / previous_price AS drop_percent
FROM drops JOIN matches USING (ref_no, scraped_at)
