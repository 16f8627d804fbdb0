SELECT make, count(*) AS quotes, count(DISTINCT ref_no) AS listings, min(price) AS cheapest
FROM silver_shipping JOIN silver_parts USING (ref_no, scraped_at)
WHERE destination_port = 'ST. ELVRIN''S' AND price >= 50
GROUP BY make
