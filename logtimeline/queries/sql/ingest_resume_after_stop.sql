WITH first_files AS (
    SELECT file_id, coalesce(mark_s, 0) AS mark
    FROM routed_files LEFT JOIN publish_marks USING (dir_id)
    WHERE epoch_us(modified_at) / 1e6 >= mark AND epoch_us(modified_at) < epoch_us(DATE '2024-11-03')
    QUALIFY row_number() OVER (PARTITION BY dir_id ORDER BY file_name) <= 3
), first_run AS (
    SELECT 1 AS run_no, file_id, line_no, dir_id, topic, epoch_s
    FROM (
        SELECT * REPLACE (arg_max(layout, (file_name, -line_no)) OVER (PARTITION BY dir_id) AS layout)
        FROM file_lines JOIN first_files USING (file_id)
    ) JOIN line_times USING (file_id, line_no, layout)
    WHERE epoch_s > mark
), second_files AS (
    SELECT file_id, coalesce(newest, mark_s, 0) AS mark
    FROM routed_files
    LEFT JOIN publish_marks USING (dir_id)
    LEFT JOIN (SELECT dir_id, max(epoch_s) AS newest FROM first_run GROUP BY ALL) USING (dir_id)
    WHERE epoch_us(modified_at) / 1e6 >= mark
    QUALIFY row_number() OVER (PARTITION BY dir_id ORDER BY file_name) <= 3
)
SELECT * FROM first_run
UNION ALL
SELECT 2, file_id, line_no, dir_id, topic, epoch_s
FROM (
    SELECT * REPLACE (arg_max(layout, (file_name, -line_no)) OVER (PARTITION BY dir_id) AS layout)
    FROM file_lines JOIN second_files USING (file_id)
) JOIN line_times USING (file_id, line_no, layout)
WHERE epoch_s > mark
