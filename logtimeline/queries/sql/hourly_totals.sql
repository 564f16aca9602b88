SELECT date_trunc('hour', range_end) AS range_end,
    sum(requests)::BIGINT AS requests, sum(responses)::BIGINT AS responses
FROM minutes
GROUP BY 1
