SELECT * EXCLUDE (series) FROM file_responses WHERE series = 'responses'
