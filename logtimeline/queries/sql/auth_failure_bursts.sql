SELECT client_ip, max(size) AS peak, first(moment ORDER BY size DESC, moment) AS peak_start,
    count(*) AS refusals, count(DISTINCT site) AS sites,
    min(moment) AS first_refused_at, max(moment) AS last_refused_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY client_ip ORDER BY stamp_us RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS size
    FROM parsed_requests
    WHERE status_code = 401
)
GROUP BY ALL
HAVING peak >= 10
