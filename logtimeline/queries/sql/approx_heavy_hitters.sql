SELECT field_name, field_value, total_requests, count(*) AS estimate
FROM (
    SELECT unnest(['client_ip', 'uri', 'agent']) AS field_name,
        unnest([client_ip, uri, agent]) AS field_value,
        (SELECT count(*) FROM parsed_requests) AS total_requests
    FROM parsed_requests
)
WHERE field_value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 200 >= total_requests
