SELECT row_number() OVER (ORDER BY current_price, ref_no, scraped_at) AS pos,
    ref_no, scraped_at, title, people_viewing, current_price
FROM silver_parts AS p JOIN silver_prices USING (ref_no, scraped_at)
WHERE make ILIKE '%korv%' AND item_condition ILIKE '%used%' AND current_price BETWEEN 20 AND 2000
