SELECT preset,
    (SELECT min(range_end) FROM counted) AS merged_first,
    (SELECT max(range_end) FROM counted) AS merged_last,
    min(range_end) AS shown_first, max(range_end) AS shown_last, count(range_end) AS buckets
FROM presets LEFT JOIN charts USING (preset)
GROUP BY preset
