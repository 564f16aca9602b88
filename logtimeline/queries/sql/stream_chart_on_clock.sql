WITH viewings AS (
    SELECT epoch(TIMESTAMP '2024-11-05')::BIGINT + 60 * unnest([0, 180, 735, 765, 2160]) AS viewed_s
), buckets AS (
    SELECT viewed_s, preset, grain, (epoch_s // 60 + 1) * 60 // grain * grain AS bucket,
        viewed_s - lookback AS first_shown,
        count(*) FILTER (series = 'requests') AS requests,
        count(*) FILTER (series = 'responses') AS responses
    FROM levelled_messages JOIN viewings ON arrived_us <= viewed_s * 1000000 JOIN presets ON true
    WHERE stamp_us > epoch_us(TIMESTAMP '2024-10-06') AND spared AND series IN ('requests', 'responses')
    GROUP BY ALL
), steps AS (
    SELECT viewed_s, preset, first_shown,
        unnest(generate_series(min(bucket), max(bucket), grain)) AS bucket
    FROM buckets
    GROUP BY viewed_s, preset, first_shown, grain
)
SELECT make_timestamp(viewed_s * 1000000) AS viewed_at, preset,
    make_timestamp(bucket * 1000000) AS range_end,
    coalesce(requests, 0) AS requests, coalesce(responses, 0) AS responses
FROM steps LEFT JOIN buckets USING (viewed_s, preset, first_shown, bucket)
WHERE bucket >= first_shown
