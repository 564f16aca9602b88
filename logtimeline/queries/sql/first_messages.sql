SELECT topic, partition_no, msg_offset,
    (row_number() OVER (PARTITION BY topic ORDER BY partition_no, msg_offset))::INT AS sample_no
FROM topic_messages
QUALIFY sample_no <= 3
