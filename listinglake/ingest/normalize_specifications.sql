SELECT source_key, entry.key AS spec_key, nullif(entry.value ->> '$', '-') AS spec_value
FROM bronze_listings, json_each(raw_json, '$.specifications') AS entry
