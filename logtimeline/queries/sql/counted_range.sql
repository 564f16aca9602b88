SELECT min(range_end) AS first_bucket, max(range_end) AS last_bucket FROM minutes
