-- The dated access lines of the request topics.
SELECT topic, partition_no, msg_offset, site, stamp_us, punctual,
    make_timestamp(stamp_us) AS moment, moment::DATE AS log_day,
    f.ip AS client_ip, nullif(f.name, '-') AS user_name, f.method AS http_method, f.uri AS uri,
    coalesce(nullif(regexp_extract(f.uri, '^/([^?]*)', 1), ''), 'index') AS page,
    regexp_extract(f.uri, '(?s)\?(.*)', 1) AS param, f.protocol AS protocol,
    try_cast(f.status AS INT) AS status_code, status_code >= 500 AS server_error,
    try_cast(nullif(f.size, '-') AS BIGINT) AS bytes_sent,
    CASE WHEN f.tail <> '' THEN nullif(f.referrer, '-') END AS referrer,
    CASE WHEN f.tail <> '' THEN nullif(f.agent, '-') END AS agent,
    CASE WHEN regexp_full_match(f.referrer, '(?s)https://[^/]*\.example/.*') THEN
        coalesce(nullif(regexp_extract(f.referrer, '^https://[^/]*/([^?]*)', 1), ''), 'index')
    END AS referring_page
FROM (
    SELECT *, regexp_extract(stripped,
        '^([^ ]+) - ([^ ]+) \[[^\]]+\] "([A-Z]+) (/[^ "]*) ([^ "]+)" (\d{3}) (\d{1,12}|-)'
            || '( "([^"]*)" "([^"]*)")?\z',
        ['ip', 'name', 'method', 'uri', 'protocol', 'status', 'size', 'tail', 'referrer', 'agent']) AS f
    FROM messages
    WHERE dated AND series = 'requests'
)
WHERE f.ip <> ''
