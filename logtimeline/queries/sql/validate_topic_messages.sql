SELECT topic, arrival_day, verdict, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, arrival_day) AS day_share
FROM (
    SELECT topic, make_timestamp(arrived_us)::DATE AS arrival_day,
        CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT valid_utf8 THEN 'bad_encoding'
            WHEN m.stripped = '' THEN 'blank' WHEN NOT dated THEN 'bad_stamp'
            WHEN m.stamp_us > arrived_us THEN 'future_stamp'
            WHEN series IN ('requests', 'responses') AND page IS NULL THEN 'malformed'
            ELSE 'ok' END AS verdict
    FROM messages m LEFT JOIN parsed_traffic USING (topic, partition_no, msg_offset)
)
GROUP BY topic, arrival_day, verdict
