SELECT * FROM log_events
