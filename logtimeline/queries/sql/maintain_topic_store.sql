SELECT reading, topic, partition_no, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, unnest([
        if(arrived_us < epoch_us(TIMESTAMP '2024-10-06 15:00:00'), 'before', 'resumed'), 'fresh'
    ]) AS reading
    FROM retained
)
GROUP BY ALL
