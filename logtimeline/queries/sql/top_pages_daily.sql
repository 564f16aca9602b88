SELECT site, log_day,
    (row_number() OVER (PARTITION BY site, log_day ORDER BY count(*) DESC, page))::INT AS page_rank,
    page, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY site, log_day) AS traffic_share
FROM parsed_requests
GROUP BY site, log_day, page
QUALIFY page_rank <= 10
