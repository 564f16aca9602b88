-- Lines with their first five tokens, as written and scrubbed.
SELECT *, list_transform(head, lambda token: regexp_replace(token, '[^\pL\pN_/:+,.-]', '', 'g')) AS tokens
FROM (
    SELECT *, regexp_extract_all(line_text, '[^\t-\r\x85\pZ]+')[:5] AS head,
        regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS stripped
    FROM log_lines
)
