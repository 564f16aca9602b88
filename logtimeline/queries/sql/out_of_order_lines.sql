SELECT dir_id, topic, count(*) AS timed_lines, count(*) FILTER (behind > 0) AS behind_lines,
    count(*) FILTER (behind = 0) AS tied_lines, greatest(max(behind), 0) AS max_behind_s
FROM (
    SELECT *, max(epoch_s) OVER (PARTITION BY dir_id ORDER BY modified_at, file_name DESC, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_s AS behind
    FROM own_timed_lines
    WHERE epoch_s IS NOT NULL
)
GROUP BY ALL
