SELECT id, ref_no, review_id, rating, reviewer_name, review_date, review_text,
    min(scraped_at) OVER review AS first_seen, max(scraped_at) OVER review AS last_seen,
    count(*) OVER review AS sightings
FROM silver_reviews
WINDOW review AS (
    PARTITION BY ref_no, review_id,
        if(review_id IS NULL, [reviewer_name, review_date, review_text], NULL)
)
QUALIFY row_number() OVER (review ORDER BY scraped_at DESC, id DESC) = 1
