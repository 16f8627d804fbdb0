WITH newest AS (
    SELECT raw_json FROM bronze_listings WHERE ref_no <> ''
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC, source_key) = 1
)
SELECT raw_json ->> '$.item_location' AS item_location, count(*) AS listings,
    count(*) FILTER ((raw_json ->> '$.price.is_bargain_price')::BOOLEAN) AS bargains,
    count(DISTINCT raw_json ->> '$.shipping.destination_country') AS countries,
    median((raw_json ->> '$.price.current_price')::DOUBLE) AS median_price,
    avg((raw_json ->> '$.people_viewing_now')::INT) AS avg_viewers,
    avg((raw_json ->> '$.reviews.average_rating')::INT) AS avg_rating
FROM newest
GROUP BY 1
