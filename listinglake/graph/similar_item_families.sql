WITH RECURSIVE links AS (
    SELECT DISTINCT listing_ref_no AS a, similar_ref_no AS b FROM silver_similar
    WHERE listing_ref_no <> similar_ref_no
), mutual AS (
    SELECT a, b FROM links INTERSECT SELECT b, a FROM links
), reached(origin, ref_no) AS (
    SELECT a, a FROM mutual GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN mutual ON a = ref_no AND b > origin
), members AS (
    SELECT ref_no, min(origin) AS family_ref_no FROM reached GROUP BY ref_no
)
SELECT ref_no, (SELECT count(*) FROM mutual WHERE a = ref_no) AS partners, family_ref_no,
    count(*) OVER (PARTITION BY family_ref_no) AS family_size
FROM members
