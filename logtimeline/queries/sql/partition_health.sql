SELECT topic, partition_no, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gaps, coalesce(max(skipped), 0) AS longest_gap,
    count(*) FILTER (behind > 0) AS disordered, greatest(max(behind), 0) AS max_disorder_us
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier - 1 AS skipped,
        CASE WHEN dated THEN max(stamp_us) FILTER (dated) OVER earlier - stamp_us END AS behind
    FROM messages
    WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
GROUP BY topic, partition_no
