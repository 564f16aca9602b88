WITH bad AS (
    SELECT site, stamp_us // 300000000 AS window_no
    FROM parsed_responses
    GROUP BY ALL
    HAVING count(*) FILTER (failure) >= 3 AND count(*) FILTER (failure) * 5 >= count(*)
), spans AS (
    SELECT site, make_timestamp(min(window_no) * 300000000) AS started_at,
        make_timestamp((max(window_no) + 1) * 300000000) AS ended_at
    FROM (SELECT *, window_no - row_number() OVER (PARTITION BY site ORDER BY window_no) AS run FROM bad)
    GROUP BY site, run
), inside AS (
    SELECT *, count(*) FILTER (failure) OVER (PARTITION BY site, started_at, page) AS page_failures
    FROM spans JOIN parsed_traffic USING (site)
    WHERE moment >= started_at AND moment < ended_at
)
SELECT site, started_at, ended_at, count(log_level) AS responses, count(*) FILTER (failure) AS failures,
    first(page ORDER BY page_failures DESC, page) AS top_page,
    count(*) FILTER (server_error) AS server_errors,
    count(DISTINCT client_ip) FILTER (server_error) AS clients_hit
FROM inside
GROUP BY ALL
