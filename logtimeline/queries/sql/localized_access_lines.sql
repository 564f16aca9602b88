SELECT record_id,
    head || strftime(wall, '%d/')
        || string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month(wall)]
        || strftime(wall, '/%Y:%H:%M:%S -03:00') || tail AS line_text
FROM (SELECT *, moment - INTERVAL 3 HOUR AS wall FROM loggable_requests)
