WITH hours AS (
    SELECT date_trunc('hour', range_end) AS range_end, series
    FROM retained
    WHERE accepted AND series IN ('requests', 'responses')
)
SELECT range_end,
    count(*) FILTER (series = 'requests') AS requests,
    count(*) FILTER (series = 'responses') AS responses
FROM (
    SELECT unnest(generate_series(min(range_end), max(range_end), INTERVAL 1 HOUR)) AS range_end
    FROM hours
) LEFT JOIN hours USING (range_end)
WHERE range_end >= TIMESTAMP '2024-11-04 12:15:00'
GROUP BY ALL
