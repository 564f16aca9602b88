SELECT file_id, line_no, topic, make_timestamp(epoch_s * 1000000) AS logged_at, epoch_s,
    logged_at::DATE AS log_day, offset_at IS NOT NULL AS has_offset, stripped AS line_text
FROM own_timed_lines
WHERE epoch_s IS NOT NULL
