WITH slices AS (
    SELECT log_day, site, page, http_method, protocol, agent, client_ip,
        count(*) AS requests, count(*) FILTER (server_error) AS server_errors
    FROM (SELECT * REPLACE (coalesce(agent, '-') AS agent) FROM parsed_requests)
    GROUP BY log_day, CUBE (site, page, http_method, protocol, agent, client_ip)
), suspects AS (
    SELECT *, max(requests) OVER day - requests AS rest,
        max(server_errors) OVER day - server_errors AS rest_errors,
        list_filter(['s' || site, 'p' || page, 'm' || http_method, 'v' || protocol, 'a' || agent,
            'c' || client_ip], lambda value: value IS NOT NULL) AS fixed
    FROM slices
    WINDOW day AS (PARTITION BY log_day)
    QUALIFY server_errors >= 5 AND 9 * server_errors >= rest_errors AND rest > 0
        AND server_errors * rest >= 3 * rest_errors * requests
)
SELECT * EXCLUDE (rest, rest_errors, fixed),
    server_errors / (server_errors + rest_errors) AS error_share,
    server_errors / requests / nullif(rest_errors / rest, 0) AS risk_ratio
FROM suspects own
WHERE NOT EXISTS (
    FROM suspects other
    WHERE other.log_day = own.log_day AND len(other.fixed) < len(own.fixed)
        AND list_has_all(own.fixed, other.fixed))
