SELECT topic, partition_no, count(*) FILTER (young) AS kept, count(*) FILTER (NOT young) AS expired,
    coalesce(sum(octet_length(payload)) FILTER (NOT young), 0)::BIGINT AS freed_bytes,
    min(msg_offset) FILTER (young) AS first_kept_offset,
    min(stamp_us) FILTER (young) AS oldest_kept_us
FROM (SELECT *, stamp_us > epoch_us(TIMESTAMP '2024-10-06 12:15:00') AS young FROM topic_messages)
GROUP BY ALL
