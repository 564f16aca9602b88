-- The two series in each minute that has either.
SELECT range_end,
    count(*) FILTER (series = 'requests') AS requests,
    count(*) FILTER (series = 'responses') AS responses
FROM counted
GROUP BY ALL
