SELECT topic, site, series, count(*) AS messages FROM messages GROUP BY ALL
