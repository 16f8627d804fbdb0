WITH specs AS (
    SELECT source_key, entry.key AS spec_key, nullif(entry.value ->> '$', '-') AS spec_value
    FROM bronze_listings, json_each(raw_json, '$.specifications') AS entry
), commonest AS (
    SELECT spec_key, spec_value AS top_value, count(*) AS top_count
    FROM specs WHERE spec_value IS NOT NULL GROUP BY spec_key, spec_value
    QUALIFY row_number() OVER (PARTITION BY spec_key ORDER BY count(*) DESC, spec_value) = 1
)
SELECT spec_key, count(*) AS records, count(spec_value) AS filled,
    count(DISTINCT spec_value) AS distinct_values, top_value, coalesce(top_count, 0) AS top_count
FROM specs LEFT JOIN commonest USING (spec_key)
GROUP BY ALL
