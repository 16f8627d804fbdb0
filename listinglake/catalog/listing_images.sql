SELECT ref_no, row_number() OVER (PARTITION BY ref_no ORDER BY id) - 1 AS pos, scraped_at, image_url
FROM silver_images
