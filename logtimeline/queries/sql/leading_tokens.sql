SELECT file_id, line_no, (generate_subscripts(head, 1) - 1)::INT AS token_no, unnest(head) AS token
FROM tokenized_lines
