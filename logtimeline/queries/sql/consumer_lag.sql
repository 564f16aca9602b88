SELECT group_name, topic, partition_no, coalesce(next_offset, min(msg_offset)) AS resume_offset,
    next_offset IS NOT NULL AS has_commit, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS pending,
    coalesce(sum(octet_length(payload)) FILTER (unread), 0)::BIGINT AS pending_bytes,
    make_timestamp(min(arrived_us) FILTER (unread)) AS oldest_pending_at
FROM group_messages
GROUP BY group_name, topic, partition_no, next_offset
