SELECT p.*,
    (SELECT count(*) FROM silver_images AS i WHERE i.ref_no = p.ref_no) AS image_count,
    (SELECT count(*) FROM silver_reviews AS r WHERE r.ref_no = p.ref_no) AS review_count,
    (SELECT avg(rating) FROM silver_reviews AS r WHERE r.ref_no = p.ref_no) AS avg_rating
FROM (
    SELECT DISTINCT ref_no, title, make, model, product_name, model_code, reg_year_month,
        mileage, engine_model, engine_size, fuel, drive, transmission, genuine_parts_no
    FROM silver_parts
) AS p
