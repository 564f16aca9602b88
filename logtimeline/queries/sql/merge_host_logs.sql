SELECT host_name,
    row_number() OVER (
        PARTITION BY host_name ORDER BY taken_s NULLS FIRST, series, modified_at, file_id, line_no
    ) AS seq,
    file_id, line_no, series, make_timestamp(taken_s * 1000000) AS logged_at,
    epoch_s IS NOT NULL AS is_timed, line_text
FROM (
    SELECT *, last_value(epoch_s IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no) AS taken_s
    FROM local_timed_lines
)
