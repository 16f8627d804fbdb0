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
), weeks AS (
    SELECT destination_port, freight_method, date_trunc('week', scraped_at)::DATE AS week_start,
        count(*) AS quotes, count(transit_days) AS dated, avg(transit_days) AS avg_days,
        list_sort(list(transit_days))[(9 * count(transit_days) + 9) // 10] AS p90_days
    FROM timed GROUP BY ALL
)
SELECT w.*, p.avg_days AS previous_avg_days
FROM weeks AS w LEFT JOIN weeks AS p
    ON p.week_start = w.week_start - 7
    AND p.destination_port IS NOT DISTINCT FROM w.destination_port
    AND p.freight_method IS NOT DISTINCT FROM w.freight_method
