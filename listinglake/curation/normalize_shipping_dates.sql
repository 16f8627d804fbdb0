WITH dated AS (
    SELECT *,
        CASE
            WHEN trim(etd, ' ') SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(etd AS DATE)
            WHEN trim(etd, ' ') SIMILAR TO '[A-Za-z]{3} \d\d?' THEN (
                SELECT min(day)
                FROM (
                    SELECT try_strptime(y || ' ' || trim(etd, ' '), '%Y %b %d')::DATE AS day
                    FROM unnest([year(scraped_at), year(scraped_at) + 1]) AS years(y)
                )
                WHERE day - scraped_at::DATE BETWEEN 0 AND 365
            )
        END AS etd_date,
        CASE
            WHEN trim(eta, ' ') SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(eta AS DATE)
            WHEN trim(eta, ' ') SIMILAR TO '[A-Za-z]{3} \d\d?' THEN (
                SELECT min(day)
                FROM (
                    SELECT try_strptime(y || ' ' || trim(eta, ' '), '%Y %b %d')::DATE AS day
                    FROM unnest([year(scraped_at), year(scraped_at) + 1]) AS years(y)
                )
                WHERE day - scraped_at::DATE BETWEEN 0 AND 365
            )
        END AS eta_date
    FROM silver_shipping
), timed AS (
    SELECT *, if(eta_date >= etd_date, eta_date - etd_date, NULL)::INT AS transit_days FROM dated
), estimated AS (
    SELECT *, regexp_extract_all(estimated_delivery, '\d+') AS numbers,
        CASE
            WHEN lower(estimated_delivery) SIMILAR TO ' *\d{1,4} *(- *\d{1,4} *)?days? *' THEN 1
            WHEN lower(estimated_delivery) SIMILAR TO ' *\d{1,4} *(- *\d{1,4} *)?weeks? *' THEN 7
        END AS unit
    FROM timed
)
SELECT id, ref_no, etd_date, eta_date, transit_days,
    try_cast(numbers[1] AS INT) * unit AS min_days, try_cast(numbers[-1] AS INT) * unit AS max_days
FROM estimated
