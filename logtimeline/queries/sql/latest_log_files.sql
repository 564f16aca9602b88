SELECT file_id, dir_id, file_name
FROM routed_files
QUALIFY row_number() OVER (PARTITION BY dir_id ORDER BY file_name) <= 3
