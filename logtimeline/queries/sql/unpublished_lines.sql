SELECT file_id, line_no, make_timestamp(epoch_s * 1000000) AS logged_at, mark AS mark_s
FROM ingested_lines
WHERE epoch_s > mark
