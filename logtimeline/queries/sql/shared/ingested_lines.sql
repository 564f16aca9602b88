-- The lines of the chosen files, timed under the first layout of their directory.
SELECT * FROM (
    SELECT * RENAME (layout AS own_layout),
        arg_min(layout, (replay_no, line_no)) OVER (PARTITION BY dir_id) AS layout
    FROM file_lines JOIN chosen_files USING (file_id, dir_id)
) LEFT JOIN line_times USING (file_id, line_no, layout)
