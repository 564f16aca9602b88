SELECT * FROM minutes WHERE range_end >= TIMESTAMP '2024-11-04 12:15:00'
