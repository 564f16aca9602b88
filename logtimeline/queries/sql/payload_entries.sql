SELECT call_id, entry_no, topic, line_text, a.uri AS uri FROM call_entries
