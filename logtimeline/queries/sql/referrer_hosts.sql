WITH sourced AS (
    SELECT *, CASE WHEN referrer IS NULL THEN '(none)' ELSE coalesce(nullif(translate(
        regexp_extract(referrer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(other)') END AS source_host
    FROM parsed_requests
    WHERE referring_page IS NULL
)
SELECT site, source_host, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    first(page ORDER BY landings DESC, page) AS top_page,
    count(*) FILTER (status_code = 404) AS not_found
FROM (SELECT *, count(*) OVER (PARTITION BY site, source_host, page) AS landings FROM sourced)
GROUP BY ALL
