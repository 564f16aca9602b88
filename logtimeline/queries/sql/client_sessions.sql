WITH ordered AS (
    SELECT * REPLACE (coalesce(agent, '-') AS agent), row_number() OVER visit AS place,
        coalesce(stamp_us - lag(stamp_us) OVER visit > 1800000000, true) AS opens
    FROM parsed_requests
    WINDOW visit AS (PARTITION BY site, client_ip, agent ORDER BY moment, topic, partition_no, msg_offset)
)
SELECT site, client_ip, agent, min(moment) AS started_at, max(moment) AS ended_at,
    count(*) AS requests, count(DISTINCT page) AS pages,
    arg_min(page, place) AS entry_page, arg_max(page, place) AS exit_page,
    count(*) FILTER (server_error) AS server_errors, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site, client_ip, agent ORDER BY place) AS session_no
    FROM ordered
)
GROUP BY site, client_ip, agent, session_no
