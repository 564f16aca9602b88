WITH days AS (
    SELECT timezone('Europe/Berlin', to_timestamp(end_s))::DATE::TIMESTAMP AS midnight, series
    FROM counted
)
SELECT midnight::DATE AS local_day,
    make_timestamp(epoch_us(timezone('Europe/Berlin', midnight))) AS day_start,
    ((epoch(timezone('Europe/Berlin', midnight + INTERVAL 1 DAY))
        - epoch(timezone('Europe/Berlin', midnight))) / 3600)::INT AS day_hours,
    count(*) FILTER (series = 'requests') AS requests,
    count(*) FILTER (series = 'responses') AS responses
FROM (
    SELECT unnest(generate_series(min(midnight), max(midnight), INTERVAL 1 DAY)) AS midnight FROM days
) LEFT JOIN days USING (midnight)
WHERE midnight >= TIMESTAMP '2024-10-07'
GROUP BY midnight
