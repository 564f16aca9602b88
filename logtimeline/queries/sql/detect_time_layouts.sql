WITH firsts AS (
    SELECT file_id, min(line_no) AS layout_line_no, arg_min(layout, line_no) AS first_layout
    FROM file_lines
    WHERE layout IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, dir_id, layout_line_no, first_layout AS layout,
    count(*) FILTER (l.layout = first_layout) AS same_lines,
    count(*) FILTER (l.layout <> first_layout) AS other_lines,
    count(line_no) FILTER (l.layout IS NULL) AS undated_lines
FROM routed_files LEFT JOIN firsts USING (file_id) LEFT JOIN file_lines l USING (file_id, dir_id)
GROUP BY ALL
