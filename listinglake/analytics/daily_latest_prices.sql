SELECT ref_no, scraped_at::DATE AS scrape_date, scraped_at, current_price, original_price,
    you_save_percent, is_bargain, count(*) OVER one_day AS snapshots,
    min(current_price) OVER one_day AS low_price, max(current_price) OVER one_day AS high_price
FROM silver_prices
WINDOW one_day AS (PARTITION BY ref_no, scraped_at::DATE)
QUALIFY scraped_at = max(scraped_at) OVER one_day
