SELECT site,
    regexp_replace(regexp_replace(detail, '(?s)^(.*) for .*', '\1'), '[0-9]+', '#', 'g') AS signature,
    count(*) AS failures, count(DISTINCT page) AS pages,
    min(moment) AS first_seen, max(moment) AS last_seen,
    count(*) FILTER (moment >= TIMESTAMP '2024-11-04 12:15:00') AS recent,
    first(detail ORDER BY moment, detail) AS example
FROM parsed_responses
WHERE failure
GROUP BY ALL
