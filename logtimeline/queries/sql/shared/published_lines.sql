-- The lines that an ingest from the stored marks publishes.
SELECT dir_id, topic, epoch_s, stripped AS line_text,
    row_number() OVER (PARTITION BY dir_id ORDER BY replay_no, line_no) AS seq
FROM ingested_lines
WHERE epoch_s > mark
