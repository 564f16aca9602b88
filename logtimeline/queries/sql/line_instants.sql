SELECT file_id, line_no, make_timestamp(epoch_s * 1000000) AS logged_at FROM own_timed_lines
