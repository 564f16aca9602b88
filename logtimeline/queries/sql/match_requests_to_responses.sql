SELECT q.topic, q.partition_no, q.msg_offset, q.page, q.status_code,
    a.partition_no AS response_partition_no, a.msg_offset AS response_offset, a.log_level,
    a.stamp_us - q.stamp_us AS delay_us
FROM parsed_requests q
LEFT JOIN parsed_responses a
    ON a.site = q.site AND a.page = q.page AND a.stamp_us BETWEEN q.stamp_us AND q.stamp_us + 10000000
QUALIFY row_number() OVER (PARTITION BY q.topic, q.partition_no, q.msg_offset
    ORDER BY a.stamp_us, a.topic, a.partition_no, a.msg_offset) = 1
