-- The timelines of all presets.
WITH buckets AS (
    SELECT preset, grain, horizon, end_s // grain * grain AS bucket,
        count(*) FILTER (series = 'requests') AS requests,
        count(*) FILTER (series = 'responses') AS responses
    FROM counted JOIN presets ON true
    GROUP BY ALL
), steps AS (
    SELECT preset, horizon, unnest(generate_series(min(bucket), max(bucket), grain)) AS bucket
    FROM buckets
    GROUP BY preset, horizon, grain
)
SELECT preset, make_timestamp(bucket * 1000000) AS range_end,
    coalesce(requests, 0) AS requests, coalesce(responses, 0) AS responses
FROM steps LEFT JOIN buckets USING (preset, horizon, bucket)
WHERE bucket >= horizon
