SELECT topic, range_end, range_end - INTERVAL 1 MINUTE AS window_start, series, count(*) AS n
FROM retained
WHERE spared
GROUP BY ALL
