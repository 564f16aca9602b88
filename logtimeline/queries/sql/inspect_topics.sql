SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY partition_no, msg_offset))::INT AS sample_no,
    partition_no, msg_offset, epoch_s, preview,
    CASE WHEN series = 'responses' THEN log_level END AS log_level,
    CASE WHEN series = 'responses' THEN accepted END AS accepted
FROM levelled_messages
QUALIFY sample_no <= 3
