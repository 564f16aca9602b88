SELECT site, log_day, page,
    count(status_code) AS requests, count(*) FILTER (server_error) AS server_errors,
    count(log_level) AS responses, count(*) FILTER (failure) AS failures,
    requests - responses AS shortfall, responses / nullif(requests, 0) AS answer_ratio
FROM parsed_traffic
GROUP BY site, log_day, page
