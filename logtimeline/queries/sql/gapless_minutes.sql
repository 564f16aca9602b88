SELECT range_end, coalesce(requests, 0) AS requests, coalesce(responses, 0) AS responses
FROM (
    SELECT unnest(generate_series(min(range_end), max(range_end), INTERVAL 1 MINUTE)) AS range_end
    FROM minutes
) LEFT JOIN minutes USING (range_end)
