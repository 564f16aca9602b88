WITH shown AS (
    SELECT *, contains(line_text, '[CRITICAL]') OR contains(line_text, '" 504 ') AS is_hit
    FROM log_lines JOIN routed_files USING (file_id)
    QUALIFY bool_or(is_hit) OVER (
        PARTITION BY file_id ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT file_id, line_no, host_name, file_name,
    dense_rank() OVER (PARTITION BY file_id ORDER BY run) AS block_no, is_hit, line_text
FROM (SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM shown)
