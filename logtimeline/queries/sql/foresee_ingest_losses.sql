SELECT dir_id, topic, count(*) AS new_lines, count(*) FILTER (sent) AS published,
    count(*) FILTER (sent IS NULL) AS in_unread_files, count(*) FILTER (NOT sent) AS misread,
    count(*) FILTER (sent IS NOT TRUE AND epoch_s <= newest_epoch) AS lost
FROM own_timed_lines
LEFT JOIN publish_marks USING (dir_id)
LEFT JOIN published_summary USING (dir_id)
LEFT JOIN (
    SELECT file_id, line_no, coalesce(epoch_s > mark, false) AS sent FROM ingested_lines
) USING (file_id, line_no)
WHERE epoch_s > coalesce(mark_s, 0)
GROUP BY dir_id, topic
