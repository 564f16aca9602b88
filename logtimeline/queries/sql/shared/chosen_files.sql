-- The files that an ingest from the stored marks reads.
SELECT file_id, dir_id, mark,
    (row_number() OVER (PARTITION BY dir_id ORDER BY file_name DESC))::INT AS replay_no
FROM (
    SELECT *, coalesce(mark_s, 0) AS mark
    FROM routed_files LEFT JOIN publish_marks USING (dir_id)
    WHERE epoch_us(modified_at) / 1e6 >= mark
    QUALIFY row_number() OVER (PARTITION BY dir_id ORDER BY file_name) <= 3
)
