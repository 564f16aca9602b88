SELECT topic, partition_no, msg_offset, site, moment, log_day, client_ip, user_name, http_method,
    page, param, status_code, bytes_sent, referrer, agent
FROM parsed_requests
