SELECT topic, range_end, count(*) AS n FROM retained GROUP BY ALL
