SELECT record_id, moment::DATE AS log_day, line_text FROM logged_responses
