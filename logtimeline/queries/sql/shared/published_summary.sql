-- What that ingest publishes from each directory.
SELECT dir_id, count(*) AS published,
    arg_min(line_text, seq) AS first_line, arg_min(epoch_s, seq) AS first_epoch,
    arg_max(line_text, seq) AS last_line, arg_max(epoch_s, seq) AS last_epoch,
    max(epoch_s) AS newest_epoch
FROM published_lines
GROUP BY ALL
