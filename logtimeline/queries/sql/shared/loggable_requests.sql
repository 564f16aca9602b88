-- The distinct request records that fit on a line, with the text before and after their time.
SELECT DISTINCT record_id, make_timestamp(epoch_us(logged_at)) AS moment,
    client_ip || ' - ' || coalesce(user_name, '-') || ' [' AS head,
    '] "' || http_method || ' ' || uri || ' ' || protocol || '" ' || status_code || ' '
        || coalesce(bytes_sent::TEXT, '-')
        || CASE WHEN referrer IS NULL AND agent IS NULL THEN ''
            ELSE ' "' || coalesce(referrer, '-') || '" "' || coalesce(agent, '-') || '"' END AS tail
FROM request_records
WHERE logged_at IS NOT NULL AND NOT regexp_matches(head || tail, '[\n\r]')
