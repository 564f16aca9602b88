SELECT site, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(status_code) AS requests, count(log_level) AS responses,
    count(*) FILTER (failure) AS failures, failures / nullif(responses, 0) AS failure_rate
FROM (
    SELECT *, date_trunc('minute', moment) - to_minutes(unnest(range(5))) AS window_start
    FROM parsed_traffic
)
GROUP BY site, window_start
