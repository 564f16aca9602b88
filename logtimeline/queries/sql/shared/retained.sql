-- The messages of the last 30 days, with the end of their minute in epoch seconds.
SELECT *, (epoch_s // 60 + 1) * 60 AS end_s, make_timestamp(end_s * 1000000) AS range_end
FROM levelled_messages
WHERE stamp_us > epoch_us(TIMESTAMP '2024-10-06 12:15:00')
