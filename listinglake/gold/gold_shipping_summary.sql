SELECT ref_no, count(DISTINCT destination_port) AS port_count,
    count(DISTINCT freight_method) AS method_count,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM silver_shipping
GROUP BY ALL
