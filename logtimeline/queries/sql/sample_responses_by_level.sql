SELECT topic, log_level,
    (row_number() OVER (stratum ORDER BY sha256(topic || ':' || partition_no || ':' || msg_offset)))::INT
        AS sample_no,
    partition_no, msg_offset, stripped AS line_text,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM parsed_responses
WINDOW stratum AS (PARTITION BY topic, log_level)
QUALIFY sample_no <= 20
