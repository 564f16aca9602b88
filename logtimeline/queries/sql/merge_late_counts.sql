SELECT *, CASE WHEN n_before = 0 THEN 'inserted' WHEN n > n_before THEN 'updated' ELSE 'unchanged' END
    AS change_kind
FROM (
    SELECT topic, make_timestamp((epoch_s // 60 + 1) * 60000000) AS range_end,
        count(*) FILTER (arrived_us < epoch_us(TIMESTAMP '2024-11-01 16:00:00')) AS n_before,
        count(*) AS n
    FROM levelled_messages
    WHERE dated AND spared
    GROUP BY ALL
)
