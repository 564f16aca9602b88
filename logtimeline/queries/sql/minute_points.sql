SELECT range_end, unnest(['requests', 'responses']) AS series, unnest([requests, responses]) AS n
FROM minutes
