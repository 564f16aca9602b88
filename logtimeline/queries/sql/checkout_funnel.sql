WITH served AS (
    SELECT DISTINCT site, log_day, user_name, page, moment
    FROM parsed_requests
    WHERE user_name IS NOT NULL AND status_code < 400
), searched AS (
    SELECT * FROM served WHERE page = 'search'
), viewed AS (
    SELECT DISTINCT b.* FROM searched a JOIN served b USING (site, log_day, user_name)
    WHERE b.page = 'item' AND b.moment > a.moment
), chose AS (
    SELECT DISTINCT b.* FROM viewed a JOIN served b USING (site, log_day, user_name)
    WHERE b.page = 'basket' AND b.moment > a.moment
), paid AS (
    SELECT DISTINCT b.* FROM chose a JOIN served b USING (site, log_day, user_name)
    WHERE b.page = 'checkout' AND b.moment > a.moment
)
SELECT site, log_day, count(DISTINCT user_name) AS users,
    count(DISTINCT user_name) FILTER (step = 1) AS reached_search,
    count(DISTINCT user_name) FILTER (step = 2) AS reached_item,
    count(DISTINCT user_name) FILTER (step = 3) AS reached_basket,
    count(DISTINCT user_name) FILTER (step = 4) AS reached_checkout
FROM (
    SELECT *, 0 AS step FROM served UNION ALL SELECT *, 1 FROM searched
    UNION ALL SELECT *, 2 FROM viewed UNION ALL SELECT *, 3 FROM chose UNION ALL SELECT *, 4 FROM paid
)
GROUP BY ALL
