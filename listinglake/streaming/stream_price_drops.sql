SELECT p.ref_no, p.scraped_at, p.current_price, max(k.scraped_at) AS previous_at,
    arg_max(k.current_price, k.scraped_at) AS previous_price
FROM silver_prices AS p JOIN silver_prices AS k ON k.ref_no = p.ref_no AND k.id < p.id
WHERE p.current_price > 0 AND k.current_price > 0
GROUP BY p.ref_no, p.scraped_at, p.current_price
HAVING p.scraped_at >= previous_at AND p.current_price <= 0.95 * previous_price
