SELECT * EXCLUDE (series) FROM file_requests
