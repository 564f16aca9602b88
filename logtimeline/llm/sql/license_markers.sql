WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), markers AS (
    SELECT row_no, place - 1 AS place, CASE
        WHEN word || ' ' || lead(word) OVER w = 'cc by' THEN 'cc-by'
        ELSE CASE word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved'
        END
    END AS label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (FROM markers WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, n_words
