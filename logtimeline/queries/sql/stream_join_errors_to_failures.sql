SELECT q.topic, q.partition_no, q.msg_offset, q.moment, q.page, q.status_code,
    a.partition_no AS failure_partition_no, a.msg_offset AS failure_offset, a.detail,
    a.stamp_us - q.stamp_us AS delay_us
FROM (SELECT * FROM parsed_requests WHERE punctual AND server_error) q
LEFT JOIN (SELECT * FROM parsed_responses WHERE punctual AND failure) a
    ON a.site = q.site AND a.page = q.page AND a.stamp_us BETWEEN q.stamp_us AND q.stamp_us + 10000000
