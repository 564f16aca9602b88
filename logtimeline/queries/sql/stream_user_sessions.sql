WITH ordered AS (
    SELECT *, stamp_us - lag(stamp_us, 1, 0) OVER (PARTITION BY site, user_name ORDER BY stamp_us)
        > 1800000000 AS opens
    FROM parsed_requests
    WHERE punctual AND user_name IS NOT NULL
)
SELECT site, user_name, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS requests,
    count(*) FILTER (server_error) AS server_errors, count(DISTINCT client_ip) AS addresses
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site, user_name ORDER BY stamp_us) AS session_no
    FROM ordered
)
GROUP BY site, user_name, session_no
