SELECT grouping(s, m, c)::INT AS rolled_up, coalesce(s, '(all)') AS site,
    coalesce(m, '(all)') AS http_method, coalesce(c, '(all)') AS status_class,
    count(*) AS requests, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
    count(DISTINCT client_ip) AS clients, count(DISTINCT user_name) AS users
FROM (SELECT *, site AS s, http_method AS m, (status_code // 100) || 'xx' AS c FROM parsed_requests)
GROUP BY CUBE (s, m, c)
HAVING count(*) > 0
