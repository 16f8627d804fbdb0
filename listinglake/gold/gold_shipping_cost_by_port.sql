SELECT destination_port, freight_method, count(*) AS option_count,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM silver_shipping
GROUP BY ALL
