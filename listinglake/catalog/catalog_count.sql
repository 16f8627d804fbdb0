SELECT count(*) AS total, (count(*) + 19) // 20 AS pages
FROM silver_parts AS p JOIN silver_prices USING (ref_no, scraped_at)
WHERE make ILIKE '%korv%' AND item_condition ILIKE '%used%' AND current_price BETWEEN 20 AND 2000
