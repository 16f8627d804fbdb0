SELECT 'bronze_listings' AS table_name, 'bronze' AS layer, count(*) AS row_count
FROM bronze_listings
UNION ALL SELECT 'silver_parts', 'silver', count(*) FROM silver_parts
UNION ALL SELECT 'silver_prices', 'silver', count(*) FROM silver_prices
UNION ALL SELECT 'silver_shipping', 'silver', count(*) FROM silver_shipping
UNION ALL SELECT 'silver_similar', 'silver', count(*) FROM silver_similar
UNION ALL SELECT 'silver_images', 'silver', count(*) FROM silver_images
UNION ALL SELECT 'silver_reviews', 'silver', count(*) FROM silver_reviews
UNION ALL SELECT 'gold_daily_price_summary', 'gold', 0
UNION ALL SELECT 'gold_shipping_cost_by_port', 'gold', 0
UNION ALL SELECT 'gold_parts_summary', 'gold', 0
UNION ALL SELECT 'gold_shipping_summary', 'gold', 0
