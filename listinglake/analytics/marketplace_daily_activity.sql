WITH lives AS (
    SELECT min(scraped_at)::DATE AS born, max(scraped_at)::DATE AS last_seen
    FROM silver_parts GROUP BY ref_no
), calendar AS (
    SELECT unnest(generate_series(min(born), max(last_seen), INTERVAL 1 DAY))::DATE AS activity_date
    FROM lives
)
SELECT activity_date, count(*) FILTER (born = activity_date) AS new_listings,
    count(*) FILTER (last_seen + 1 = activity_date) AS removed_listings,
    count(*) FILTER (last_seen >= activity_date) AS active_listings, count(*) AS total_listings,
    avg(activity_date - born) FILTER (last_seen >= activity_date) AS avg_age_days
FROM calendar JOIN lives ON born <= activity_date
GROUP BY ALL
