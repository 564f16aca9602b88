SELECT site, date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (status_code // 100 = 2) AS status_2xx,
    count(*) FILTER (status_code // 100 = 3) AS status_3xx,
    count(*) FILTER (status_code // 100 = 4) AS status_4xx,
    count(*) FILTER (status_code // 100 = 5) AS status_5xx,
    count(*) FILTER (status_code // 100 NOT IN (2, 3, 4, 5)) AS status_other,
    count(*) FILTER (log_level = 'DEBUG') AS level_debug,
    count(*) FILTER (log_level = 'INFO') AS level_info,
    count(*) FILTER (log_level = 'WARNING') AS level_warning,
    count(*) FILTER (log_level = 'ERROR') AS level_error,
    count(*) FILTER (log_level = 'CRITICAL') AS level_critical,
    count(*) FILTER (log_level NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')) AS level_other
FROM parsed_traffic
GROUP BY ALL
