SELECT DISTINCT ref_no FROM bronze_listings WHERE ref_no <> ''
