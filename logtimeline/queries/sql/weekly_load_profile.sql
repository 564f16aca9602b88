WITH loads AS (
    SELECT topic, isodow(moment)::INT AS weekday_no, hour(moment)::INT AS hour_no,
        count(*) OVER (PARTITION BY topic, date_trunc('minute', moment)) AS in_minute,
        count(*) OVER (PARTITION BY topic, epoch_s) AS in_second
    FROM log_events
    WHERE moment >= TIMESTAMP '2024-10-07' AND moment < TIMESTAMP '2024-11-04'
)
SELECT topic, weekday_no, hour_no, count(in_minute) AS messages, messages / 240 AS mean_per_minute,
    coalesce(max(in_minute), 0) AS peak_per_minute, coalesce(max(in_second), 0) AS peak_per_second
FROM (
    SELECT topic, (slot // 24 + 1)::INT AS weekday_no, (slot % 24)::INT AS hour_no
    FROM (SELECT topic, unnest(range(168)) AS slot FROM (SELECT DISTINCT topic FROM loads))
) LEFT JOIN loads USING (topic, weekday_no, hour_no)
GROUP BY topic, weekday_no, hour_no
