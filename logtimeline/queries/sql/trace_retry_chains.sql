WITH attempts AS (
    SELECT *, coalesce(
        lag(status_code) OVER attempt >= 500 AND stamp_us - lag(stamp_us) OVER attempt <= 60000000,
        false) AS retry
    FROM (
        SELECT DISTINCT site, client_ip, coalesce(agent, '-') AS agent, http_method, uri, stamp_us,
            status_code
        FROM parsed_requests
    )
    WINDOW attempt AS (
        PARTITION BY site, client_ip, agent, http_method, uri ORDER BY stamp_us, status_code DESC)
), chained AS (
    SELECT *, count(*) FILTER (NOT retry) OVER (
        PARTITION BY site, client_ip, agent, http_method, uri ORDER BY stamp_us, status_code DESC
    ) AS chain_no
    FROM attempts
)
SELECT site, client_ip, agent, http_method, uri,
    make_timestamp(min(stamp_us)) AS started_at, make_timestamp(max(stamp_us)) AS ended_at,
    count(*) - 1 AS retries, arg_max(status_code, (stamp_us, -status_code)) AS last_status,
    last_status < 400 AS recovered
FROM chained
GROUP BY site, client_ip, agent, http_method, uri, chain_no
HAVING retries > 0
