SELECT site, client_ip, min(moment) AS first_seen, max(moment) AS last_seen, count(*) AS requests,
    arg_max(page, place) AS last_page, arg_max(status_code, place) AS last_status,
    arg_max(user_name, place) AS last_user
FROM (
    SELECT *, row_number() OVER (ORDER BY moment, topic, partition_no, msg_offset) AS place
    FROM parsed_requests
)
GROUP BY ALL
