SELECT record_id, moment AS logged_at, line_text FROM logged_responses
