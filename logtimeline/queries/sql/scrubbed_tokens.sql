SELECT file_id, line_no, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM tokenized_lines
