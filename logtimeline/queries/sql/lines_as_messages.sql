SELECT topic, hex(encode(stripped)) AS payload, epoch_s * 1000000 AS stamp_us
FROM own_timed_lines
WHERE epoch_s IS NOT NULL
