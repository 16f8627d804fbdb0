WITH RECURSIVE latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), fingerprints AS (
    SELECT ref_no, upper(regexp_replace(genuine_parts_no, '[^A-Za-z0-9]', '', 'g')) AS part_no,
        reg_year_month, mileage
    FROM latest WHERE part_no <> '' AND reg_year_month <> '' AND mileage <> ''
), photos AS (
    SELECT * FROM (SELECT DISTINCT ref_no, image_url FROM silver_images JOIN latest USING (ref_no))
    QUALIFY count(*) OVER (PARTITION BY image_url) <= 10
), links AS (
    SELECT x.ref_no AS a, y.ref_no AS b FROM photos AS x JOIN photos AS y USING (image_url)
    UNION
    SELECT x.ref_no, y.ref_no
    FROM fingerprints AS x JOIN fingerprints AS y USING (part_no, reg_year_month, mileage)
), reached(ref_no, other) AS (
    SELECT a, b FROM links UNION SELECT ref_no, b FROM reached JOIN links ON a = other
), debuts AS (
    SELECT ref_no, min(scraped_at) AS first_seen FROM silver_parts GROUP BY ref_no
)
SELECT own.ref_no, own.first_seen,
    first(other ORDER BY member.first_seen, other) AS original_ref_no, count(*) AS group_size
FROM reached JOIN debuts AS own USING (ref_no) JOIN debuts AS member ON member.ref_no = other
GROUP BY own.ref_no, own.first_seen HAVING count(*) >= 2
