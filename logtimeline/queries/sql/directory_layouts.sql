SELECT DISTINCT dir_id, layout FROM ingested_lines WHERE layout IS NOT NULL
