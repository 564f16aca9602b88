SELECT file_id, dir_id, file_name, topic, coalesce(lines, 0) AS line_count,
    CASE WHEN topic IS NULL THEN 'unrouted'
        WHEN file_id NOT IN (SELECT file_id FROM routed_files) THEN 'not_log'
        WHEN epoch_us(modified_at) / 1e6 < coalesce(mark_s, 0) THEN 'too_old'
        WHEN replay_no IS NULL THEN 'over_limit' ELSE 'read' END AS decision,
    replay_no
FROM log_files
LEFT JOIN log_dirs USING (dir_id)
LEFT JOIN publish_marks USING (dir_id)
LEFT JOIN chosen_files USING (file_id, dir_id)
LEFT JOIN (SELECT file_id, count(*) AS lines FROM log_lines GROUP BY ALL) USING (file_id)
