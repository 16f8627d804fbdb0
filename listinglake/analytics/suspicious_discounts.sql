SELECT p.ref_no, p.scraped_at, p.original_price, p.current_price,
    max(h.current_price) AS prior_high, count(*) AS prior_snapshots,
    p.original_price::DOUBLE / max(h.current_price) AS overstatement,
    p.current_price < min(h.current_price) AS really_cheaper
FROM silver_prices AS p JOIN silver_prices AS h
    ON h.ref_no = p.ref_no AND h.current_price > 0
    AND h.scraped_at >= p.scraped_at - INTERVAL 720 HOURS AND h.scraped_at < p.scraped_at
WHERE p.current_price > 0 AND p.original_price > p.current_price
GROUP BY p.ref_no, p.scraped_at, p.original_price, p.current_price
HAVING p.original_price > 1.1 * max(h.current_price)
