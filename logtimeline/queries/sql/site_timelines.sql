WITH hours AS (SELECT site, date_trunc('hour', range_end) AS range_end, series FROM counted)
SELECT site, range_end,
    count(*) FILTER (series = 'requests') AS requests,
    count(*) FILTER (series = 'responses') AS responses
FROM (
    SELECT site, unnest(generate_series(min(range_end), max(range_end), INTERVAL 1 HOUR)) AS range_end
    FROM hours
    GROUP BY site
) LEFT JOIN hours USING (site, range_end)
GROUP BY ALL
