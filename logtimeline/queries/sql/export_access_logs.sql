SELECT record_id, (moment + INTERVAL 1 HOUR)::DATE AS log_day,
    head || strftime(moment + INTERVAL 1 HOUR, '%d/%b/%Y:%H:%M:%S +01:00') || tail AS line_text
FROM loggable_requests
