SELECT series, hour_label AS range_end, count(*) FILTER (overdue_us <= 0) AS first_shown, count(*) AS n,
    (greatest(max(overdue_us), 0) + 999999) // 1000000 AS settled_after_s
FROM (
    SELECT series, date_trunc('hour', range_end) AS hour_label,
        arrived_us - epoch_us(hour_label + INTERVAL 1 HOUR) AS overdue_us
    FROM counted
)
GROUP BY series, hour_label
