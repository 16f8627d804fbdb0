SELECT ref_no, scraped_at::DATE AS scrape_date, current_price, original_price, you_save_percent,
    is_bargain, scraped_at
FROM silver_prices
