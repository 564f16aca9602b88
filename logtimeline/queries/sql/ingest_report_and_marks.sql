SELECT dir_id, topic, coalesce(files, 0)::INT AS files_read,
    coalesce(published, 0) AS published, coalesce(untimed, 0) AS rejected,
    first_line, first_epoch, last_line, last_epoch,
    coalesce(mark_s, 0) AS old_mark, coalesce(newest_epoch, 1730808900)::DOUBLE AS new_mark
FROM log_dirs
LEFT JOIN publish_marks USING (dir_id)
LEFT JOIN published_summary USING (dir_id)
LEFT JOIN (SELECT dir_id, count(*) AS files FROM chosen_files GROUP BY ALL) USING (dir_id)
LEFT JOIN (
    SELECT dir_id, count(*) AS untimed FROM ingested_lines WHERE epoch_s IS NULL GROUP BY ALL
) USING (dir_id)
