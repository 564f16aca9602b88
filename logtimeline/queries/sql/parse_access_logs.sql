SELECT * EXCLUDE (series) FROM file_requests WHERE series = 'requests'
