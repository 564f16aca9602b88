-- Messages with the level of their third token, and the two readings of the default rule.
SELECT *,
    regexp_replace(regexp_replace(tokens[3], '\[([\pL\pN_])', '\1', 'g'), '([\pL\pN_])\]', '\1', 'g')
        AS log_level,
    series <> 'responses' OR coalesce(log_level IN ('DEBUG', 'INFO', 'WARNING'), false) AS accepted,
    series <> 'responses' OR coalesce(NOT regexp_matches(text, 'DEBUG|INFO|WARNING'), false) AS spared,
    CASE WHEN length(text) > 100 THEN text[:98] || '...' ELSE text END AS preview
FROM messages
