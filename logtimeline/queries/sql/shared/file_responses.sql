-- The application lines of the log files that spell a real time.
WITH matched AS (
    SELECT *, regexp_extract(stripped,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)(?:[.,]\d+)? '
            || '\[([A-Za-z]+)\] ([^ ]+): (.+)\z',
        ['wall', 'level', 'page', 'detail']) AS f
    FROM file_lines
), timed AS (
    SELECT *, try_strptime(f.wall, '%Y-%m-%d %H:%M:%S') AS wall,
        to_timestamp(epoch(timezone(host_zone, wall - INTERVAL 1 DAY)) + 86400) AS by_old_offset,
        coalesce(nullif(regexp_extract(f.detail, '(?s)^.* for [\t-\r\x85\pZ]*[^\t-\r\x85\pZ]+'), ''),
            f.detail) AS message
    FROM matched
)
SELECT series, file_id, line_no,
    make_timestamp(epoch_us(CASE WHEN timezone(host_zone, by_old_offset) = wall THEN by_old_offset
        ELSE timezone(host_zone, wall) END)) AS logged_at,
    f.level AS log_level,
    CASE WHEN f.level IN ('ERROR', 'CRITICAL') THEN 'failed' ELSE 'served' END AS outcome,
    f.page AS page, message,
    regexp_replace(f.detail[length(message) + 1:], '^[\t-\r\x85\pZ]+', '') AS param
FROM timed
WHERE wall IS NOT NULL
