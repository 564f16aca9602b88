SELECT dir_id, replay_no, line_no, line_text FROM log_lines JOIN chosen_files USING (file_id)
