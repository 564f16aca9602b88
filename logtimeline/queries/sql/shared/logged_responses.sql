-- The distinct response records that fit on a line, with that line.
SELECT DISTINCT record_id, moment,
    strftime(moment, '%Y-%m-%d %H:%M:%S') || ' [' || log_level || '] ' || coalesce(path, 'index') || ': '
        || CASE WHEN log_level IN ('ERROR', 'CRITICAL') THEN 'Process failed' ELSE 'Respond request' END
        || ' for ' || coalesce(path, '/') || ' ' || regexp_extract(uri, '(?s)\?(.*)', 1) AS line_text
FROM (
    SELECT *, make_timestamp(epoch_us(logged_at)) AS moment,
        nullif(regexp_extract(uri, '^/([^?]*)', 1), '') AS path
    FROM response_records
)
WHERE starts_with(uri, '/') AND NOT regexp_matches(line_text, '[\n\r]')
