WITH counts AS (
    SELECT site, stamp_us // 300000000 AS window_no, count(*) AS n, count(*) FILTER (failure) AS failed
    FROM parsed_responses
    WHERE punctual
    GROUP BY ALL
), grid AS (
    SELECT *, coalesce(failed * 10 <= n, true) AS calm, failed >= 5 AND failed * 5 >= n AS raises
    FROM (
        SELECT site, unnest(generate_series(min(window_no), max(window_no) + 1)) AS window_no
        FROM counts
        GROUP BY site
    ) LEFT JOIN counts USING (site, window_no)
), alerts AS (
    SELECT r.site, min(r.window_no) AS raised, c.window_no AS cleared
    FROM (SELECT * FROM grid WHERE raises) r
    ASOF JOIN (SELECT * FROM grid WHERE calm) c ON r.site = c.site AND r.window_no < c.window_no
    GROUP BY ALL
)
SELECT site, make_timestamp((raised + 1) * 300000000) AS raised_at,
    CASE WHEN (cleared + 1) * 300 <= epoch(TIMESTAMP '2024-11-05 12:15:00')
        THEN make_timestamp((cleared + 1) * 300000000) END AS cleared_at,
    sum(failed)::BIGINT AS failures, max(failed) AS peak
FROM alerts JOIN counts USING (site)
WHERE window_no >= raised AND window_no < cleared
GROUP BY site, raised, cleared
