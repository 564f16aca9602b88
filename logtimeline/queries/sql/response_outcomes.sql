SELECT record_id, log_level,
    CASE WHEN log_level IN ('ERROR', 'CRITICAL') THEN 'failed' ELSE 'served' END AS outcome
FROM response_records
