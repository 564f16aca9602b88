-- Each message for each group that subscribes to its topic, with the group's position there.
SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS unread
FROM messages
JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) USING (topic)
LEFT JOIN (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
) USING (group_name, topic, partition_no)
