-- The dated application lines of the response topics.
SELECT topic, partition_no, msg_offset, site, stamp_us, punctual, stripped,
    make_timestamp(stamp_us) AS moment, moment::DATE AS log_day,
    f.level AS log_level, f.page AS page, f.detail AS detail,
    f.level IN ('ERROR', 'CRITICAL') AS failure
FROM (
    SELECT *, regexp_extract(stripped,
        '(?s)^\d{4}-\d\d-\d\d \d?\d:\d\d:\d\d(?:[.,]\d+)? \[([A-Za-z]+)\] ([^ ]+): (.+)\z',
        ['level', 'page', 'detail']) AS f
    FROM messages
    WHERE dated AND series = 'responses'
)
WHERE f.level <> ''
