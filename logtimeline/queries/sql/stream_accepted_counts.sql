SELECT topic, series, range_end, count(*) AS n FROM retained WHERE accepted GROUP BY ALL
