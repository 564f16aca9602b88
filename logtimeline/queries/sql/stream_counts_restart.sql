SELECT series, range_end,
    count(*) FILTER (arrived_us < epoch_us(TIMESTAMP '2024-10-25 12:00:00')) AS n_at_stop,
    count(*) AS n
FROM counted
GROUP BY ALL
