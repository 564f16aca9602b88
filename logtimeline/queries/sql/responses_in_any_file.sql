SELECT * EXCLUDE (series) FROM file_responses
