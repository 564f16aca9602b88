WITH hourly AS (
    SELECT site, date_trunc('hour', moment) AS hour_start, server_error FROM parsed_requests
), hours AS (
    SELECT site, hour_start, count(server_error) AS requests,
        count(*) FILTER (server_error) AS server_errors
    FROM (
        SELECT site,
            unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM hourly
        GROUP BY site
    ) LEFT JOIN hourly USING (site, hour_start)
    GROUP BY ALL
)
SELECT *, (requests - server_errors) / nullif(requests, 0) AS availability_1h,
    sum(requests - server_errors) OVER daily / nullif(sum(requests) OVER daily, 0) AS availability_24h,
    sum(requests - server_errors) OVER weekly / nullif(sum(requests) OVER weekly, 0) AS availability_7d
FROM hours
WINDOW daily AS (PARTITION BY site ORDER BY hour_start ROWS 23 PRECEDING),
    weekly AS (PARTITION BY site ORDER BY hour_start ROWS 167 PRECEDING)
