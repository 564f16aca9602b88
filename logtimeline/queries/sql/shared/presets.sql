-- Each preset's grain, lookback and the earliest label that it shows, in seconds.
SELECT preset, grain, lookback,
    epoch(TIMESTAMP '2024-11-05 12:15:00')::BIGINT - lookback AS horizon
FROM (VALUES ('1h', 60, 3600), ('1d', 3600, 86400), ('7d', 86400, 604800), ('1m', 86400, 2592000))
    AS listed(preset, grain, lookback)
