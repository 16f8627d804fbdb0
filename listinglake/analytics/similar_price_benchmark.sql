WITH priced AS (
    SELECT ref_no, scraped_at, current_price FROM silver_prices WHERE current_price > 0
), peers AS (
    SELECT listing_ref_no AS ref_no, s.scraped_at, p.ref_no AS peer, current_price AS peer_price
    FROM (SELECT DISTINCT listing_ref_no, scraped_at, similar_ref_no FROM silver_similar) AS s
    ASOF JOIN priced AS p ON p.ref_no = similar_ref_no AND s.scraped_at >= p.scraped_at
    WHERE similar_ref_no <> listing_ref_no
)
SELECT ref_no, scraped_at, current_price, count(*) AS peers,
    median(peer_price::DOUBLE) AS peer_median,
    current_price / median(peer_price::DOUBLE) AS price_ratio,
    first(peer ORDER BY peer_price, peer) AS cheapest_ref_no
FROM priced JOIN peers USING (ref_no, scraped_at)
GROUP BY ref_no, scraped_at, current_price
