SELECT topic, epoch_s * 1000000 AS stamp_us, stripped AS message_text
FROM own_timed_lines
WHERE epoch_s IS NOT NULL
