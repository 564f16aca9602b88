-- The lines of the log files, each timed under its own layout.
SELECT * FROM file_lines LEFT JOIN line_times USING (file_id, line_no, layout)
