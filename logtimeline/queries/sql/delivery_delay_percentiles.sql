SELECT topic, messages, early, late,
    delays[(50 * len(delays) + 99) // 100] AS p50_us, delays[(95 * len(delays) + 99) // 100] AS p95_us,
    delays[(99 * len(delays) + 99) // 100] AS p99_us, delays[-1] AS max_us
FROM (
    SELECT topic, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay > 600000000) AS late,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT topic, arrived_us - stamp_us AS delay FROM messages WHERE dated)
    GROUP BY ALL
)
