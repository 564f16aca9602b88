-- The elements of the producer calls, with their record as canonical JSON.
SELECT *, array_to_string(list_transform(regexp_extract_all(plain, '(?s)\\u....|\\.|.'), lambda c: CASE
    WHEN length(c) > 1 THEN lower(c)
    WHEN unicode(c) < 127 THEN c
    WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
    ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
    END), '') AS record_json
FROM (
    SELECT *, CASE WHEN a IS NOT NULL THEN to_json({
        'cached': a.cached,
        'caller': CASE WHEN a.caller IS NOT NULL
            THEN {'client_ip': a.caller.client_ip, 'user_name': a.caller.user_name} END,
        'labels': a.labels, 'log_level': a.log_level, 'note': a.note, 'took_ms': a.took_ms, 'uri': a.uri
    })::TEXT END AS plain
    FROM (
        SELECT call_id, topic, epoch_s, (generate_subscripts(payloads, 1) - 1)::INT AS entry_no,
            unnest(payloads).line_text AS line_text, unnest(payloads).attrs AS a
        FROM producer_calls
    )
)
