SELECT call_id, entry_no, record_json FROM call_entries WHERE record_json IS NOT NULL
