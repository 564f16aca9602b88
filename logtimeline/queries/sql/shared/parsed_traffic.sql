-- Requests and responses together. Only requests have a status_code, only responses a log_level.
SELECT * FROM parsed_requests UNION ALL BY NAME SELECT * FROM parsed_responses
