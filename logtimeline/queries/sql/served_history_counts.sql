SELECT topic, make_timestamp((epoch_s // 60 + 1) * 60000000) AS range_end, count(*) AS n
FROM levelled_messages
WHERE dated AND spared
GROUP BY ALL
