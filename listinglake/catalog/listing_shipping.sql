SELECT ref_no, row_number() OVER (PARTITION BY ref_no ORDER BY price NULLS LAST, id) - 1 AS pos,
    destination_port, freight_method, price::DOUBLE AS price,
    coalesce(nullif(currency, ''), '$') AS currency, etd, eta, estimated_delivery
FROM silver_shipping
