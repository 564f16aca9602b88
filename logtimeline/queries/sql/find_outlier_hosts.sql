WITH kinds AS (
    SELECT regexp_extract(topic, '(?s)^(.*)-', 1) AS site, host_name,
        make_timestamp(epoch_s * 1000000)::DATE AS log_day,
        CASE WHEN series = 'requests' THEN try_cast(regexp_extract(stripped,
            '^[^ ]+ - [^ ]+ \[[^\]]+\] "[A-Z]+ /[^ "]* [^ "]+" (\d{3}) (\d{1,12}|-)( "[^"]*" "[^"]*")?\z',
            1) AS INT) END AS status_code,
        series = 'responses' AND regexp_full_match(stripped,
            '(?s)\d{4}-\d\d-\d\d \d?\d:\d\d:\d\d([.,]\d+)? \[[A-Za-z]+\] [^ ]+: .+') AS response
    FROM local_timed_lines
    WHERE epoch_s IS NOT NULL
), hosts AS (
    SELECT site, host_name, log_day, count(status_code) AS requests,
        count(*) FILTER (status_code >= 500) AS server_errors, count(*) FILTER (response) AS responses
    FROM kinds
    WHERE status_code IS NOT NULL OR response
    GROUP BY ALL
), compared AS (
    SELECT own.*,
        own.requests * sum(peer.server_errors) / nullif(sum(peer.requests), 0) AS expected_errors,
        own.requests * sum(peer.responses) / nullif(sum(peer.requests), 0) AS expected_responses
    FROM hosts own LEFT JOIN hosts peer
        ON own.site = peer.site AND own.log_day = peer.log_day AND own.host_name <> peer.host_name
    GROUP BY own.site, own.host_name, own.log_day, own.requests, own.server_errors, own.responses
)
SELECT *, CASE
    WHEN expected_errors IS NULL THEN 'alone'
    WHEN server_errors >= 5 AND server_errors > 3 * expected_errors THEN 'failing'
    WHEN expected_responses >= 10 AND expected_responses > 2 * responses THEN 'quiet'
    ELSE 'normal' END AS verdict
FROM compared
