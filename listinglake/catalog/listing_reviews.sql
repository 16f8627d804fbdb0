SELECT ref_no,
    row_number() OVER (PARTITION BY ref_no ORDER BY review_date DESC NULLS LAST, id) - 1 AS pos,
    review_id, rating, reviewer_name, reviewer_country, review_date,
    coalesce(verified_buyer, false) AS verified_buyer, review_text
FROM silver_reviews
