WITH silences AS (
    SELECT site, moment AS silent_from,
        lead(moment, 1, TIMESTAMP '2024-11-05 12:15:00') OVER later AS silent_until,
        lead(moment) OVER later IS NULL AS ongoing
    FROM (SELECT DISTINCT site, moment FROM parsed_responses)
    WINDOW later AS (PARTITION BY site ORDER BY moment)
)
SELECT site, silent_from, silent_until, ongoing,
    count(*) AS requests, count(*) FILTER (server_error) AS server_errors
FROM silences JOIN parsed_requests USING (site)
WHERE silent_until > silent_from + INTERVAL 600 SECOND AND moment > silent_from AND moment < silent_until
GROUP BY ALL
HAVING count(*) >= 3
