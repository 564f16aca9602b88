WITH counts AS (
    SELECT site, date_diff('minute', TIMESTAMP '2024-10-06 12:15:00', moment) AS minute_no,
        count(status_code) AS x, count(log_level) AS y
    FROM parsed_traffic
    WHERE minute_no BETWEEN 0 AND 43199
    GROUP BY ALL
), grid AS (
    SELECT site, minute_no, coalesce(x, 0) AS x, coalesce(y, 0) AS y
    FROM (SELECT site, unnest(range(43200)) AS minute_no FROM (SELECT DISTINCT site FROM counts))
    LEFT JOIN counts USING (site, minute_no)
)
SELECT a.site, lag_minutes::INT AS lag_minutes, count(*) AS pairs,
    CASE WHEN min(a.x) < max(a.x) AND min(b.y) < max(b.y) THEN corr(a.x, b.y) END AS correlation
FROM (SELECT *, unnest(range(-10, 11)) AS lag_minutes FROM grid) a
JOIN grid b ON b.site = a.site AND b.minute_no = a.minute_no + lag_minutes
GROUP BY a.site, lag_minutes
