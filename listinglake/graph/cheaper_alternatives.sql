WITH RECURSIVE latest AS (
    SELECT * FROM silver_parts
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY scraped_at DESC) = 1
), offers AS (
    SELECT ref_no, product_name, current_price
    FROM latest JOIN silver_prices USING (ref_no, scraped_at)
    WHERE product_name IS NOT NULL AND current_price > 0
), links AS (
    SELECT DISTINCT a.ref_no AS a, b.ref_no AS b
    FROM silver_similar
    JOIN offers AS a ON a.ref_no = listing_ref_no
    JOIN offers AS b ON b.ref_no = similar_ref_no AND b.product_name = a.product_name
), paths(origin, reached, hops) AS (
    SELECT a, b, 1 FROM links
    UNION SELECT origin, b, hops + 1 FROM paths JOIN links ON a = reached WHERE hops < 3
)
SELECT own.ref_no, own.current_price, other.ref_no AS alternative_ref_no,
    other.current_price AS alternative_price, hops
FROM paths JOIN offers AS own ON own.ref_no = origin JOIN offers AS other ON other.ref_no = reached
WHERE other.current_price < own.current_price
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY other.current_price, reached, hops) = 1
