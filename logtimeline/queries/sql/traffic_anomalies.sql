WITH hours AS (
    SELECT topic, hour_no, count(stamp_us) AS n
    FROM (
        SELECT topic, unnest(generate_series(epoch(TIMESTAMP '2024-10-01')::BIGINT // 3600,
            epoch(TIMESTAMP '2024-11-05 11:00:00')::BIGINT // 3600)) AS hour_no
        FROM (SELECT DISTINCT topic FROM topic_messages)
    )
    LEFT JOIN (SELECT *, stamp_us // 3600000000 AS hour_no FROM topic_messages) USING (topic, hour_no)
    GROUP BY ALL
), compared AS (
    SELECT topic, make_timestamp(hour_no * 3600000000) AS hour_start, n,
        (median(n) OVER week)::BIGINT AS baseline, (mad(n::DOUBLE) OVER week)::BIGINT AS spread
    FROM hours
    WINDOW week AS (
        PARTITION BY topic, hour_no % 24 ORDER BY hour_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, (n - baseline) / greatest(spread, 1) AS score,
    CASE WHEN score > 5 THEN 'spike' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
WHERE hour_start >= TIMESTAMP '2024-10-08'
