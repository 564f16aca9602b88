SELECT dir_id, coalesce(mark_s, 0) AS old_mark, greatest(old_mark, newest_epoch) AS new_mark
FROM log_dirs LEFT JOIN publish_marks USING (dir_id) LEFT JOIN published_summary USING (dir_id)
