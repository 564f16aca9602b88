SELECT file_id, line_no, dir_id, stripped AS line_text,
    CASE WHEN stripped = '' THEN 'blank' WHEN own_layout IS NULL THEN 'no_date'
        WHEN own_layout <> layout THEN 'other_layout' ELSE 'bad_time' END AS reason
FROM ingested_lines
WHERE epoch_s IS NULL
