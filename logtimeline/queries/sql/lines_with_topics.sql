SELECT file_id, line_no, topic, line_text FROM log_lines JOIN routed_files USING (file_id)
