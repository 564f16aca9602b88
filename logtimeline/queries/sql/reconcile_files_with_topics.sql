SELECT topic, stripped AS line_text, in_files, coalesce(n, 0) AS in_topic,
    CASE WHEN in_topic < in_files THEN 'missing' ELSE 'surplus' END AS finding
FROM (
    SELECT topic, stripped, count(*) AS in_files
    FROM own_timed_lines JOIN publish_marks USING (dir_id)
    WHERE epoch_s <= mark_s
    GROUP BY ALL
)
LEFT JOIN (SELECT topic, stripped, count(*) AS n FROM messages GROUP BY ALL) USING (topic, stripped)
WHERE in_topic <> in_files
