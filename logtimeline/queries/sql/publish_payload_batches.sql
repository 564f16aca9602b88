SELECT call_id, entry_no, topic, try_cast(trunc(epoch_s * 1e6) AS BIGINT) AS stamp_us,
    coalesce(line_text, record_json) AS payload_text
FROM call_entries
WHERE topic IS NOT NULL AND stamp_us IS NOT NULL AND payload_text IS NOT NULL
