-- The log files with their directory's settings.
SELECT file_id, dir_id, file_name, modified_at, topic, host_name, month_lang,
    regexp_extract(topic, '[^-]*\z') AS series,
    CASE WHEN host_zone IN (SELECT name FROM pg_timezone_names()) THEN host_zone ELSE 'UTC' END
        AS host_zone
FROM log_files JOIN log_dirs USING (dir_id)
WHERE is_regular AND contains(file_name, 'log') AND NOT starts_with(file_name, '.')
