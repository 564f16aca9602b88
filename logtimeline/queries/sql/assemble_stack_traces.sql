WITH traces AS (
    SELECT file_id, head_no, count(*) AS trace_lines,
        string_agg(stripped, chr(10) ORDER BY line_no) AS trace_text
    FROM (
        SELECT *, max(line_no) FILTER (layout IS NOT NULL) OVER (PARTITION BY file_id ORDER BY line_no)
            AS head_no
        FROM file_lines
        WHERE series = 'responses'
    )
    WHERE layout IS NULL AND stripped <> ''
    GROUP BY ALL
)
SELECT l.file_id, line_no, stripped AS head_text,
    nullif(regexp_extract(stripped,
        '(?s)^\d{4}-\d\d-\d\d \d?\d:\d\d:\d\d(?:[.,]\d+)? \[([A-Za-z]+)\] [^ ]+: .', 1), '') AS log_level,
    trace_lines, trace_text
FROM traces t JOIN file_lines l ON l.file_id = t.file_id AND line_no = head_no
