SELECT record_id, coalesce(nullif(regexp_extract(uri, '^/([^?]*)', 1), ''), 'index') AS page,
    regexp_extract(uri, '(?s)\?(.*)', 1) AS param
FROM response_records
WHERE starts_with(uri, '/')
