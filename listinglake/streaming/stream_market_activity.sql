SELECT scraped_at::DATE AS activity_date, count(*) AS snapshots,
    count(DISTINCT ref_no) AS seen_listings, count(*) FILTER (scraped_at = debut) AS new_listings
FROM (SELECT *, min(scraped_at) OVER (PARTITION BY ref_no) AS debut FROM silver_parts)
GROUP BY ALL
