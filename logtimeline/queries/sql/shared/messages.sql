-- Topic messages with their text. An invalid payload is cut into whole or broken-off characters,
-- and each broken one becomes U+FFFD.
SELECT topic, partition_no, msg_offset, payload, stamp_us,
    epoch_us(arrived_at) AS arrived_us,
    regexp_extract(topic, '[^-]*\z') AS series,
    regexp_extract(topic, '(?s)^(.*)-', 1) AS site,
    stamp_us // 1000000 - (stamp_us % 1000000 < 0)::INT AS epoch_s,
    stamp_us BETWEEN 1000000000000000 AND 9999999999999999 AS dated,
    stamp_us BETWEEN arrived_us - 600000000 AND arrived_us AS punctual,
    valid_utf8, text,
    regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS stripped,
    regexp_extract_all(text, '[^\t-\r\x85\pZ]+') AS tokens
FROM (
    SELECT *,
        CASE WHEN payload IS NOT NULL THEN try(decode(payload)) IS NOT NULL END AS valid_utf8,
        CASE WHEN valid_utf8 THEN try(decode(payload)) ELSE array_to_string(list_transform(
            regexp_extract_all(hex(payload),
                '(?:C[2-9A-F]|D.)(?:[89AB].)?'
                || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '') END AS text
    FROM topic_messages
)
