-- The lines of the log files, with the classes of their tokens and their own layout.
WITH classed AS (
    SELECT *, list_transform(tokens, lambda token: CASE
        WHEN regexp_full_match(token, '\d\d/[A-Za-z]{3}/[12]\d{3}') THEN 'dmy'
        WHEN regexp_full_match(token, '[12]\d{3}-\d\d-\d\d') THEN 'iso'
        WHEN regexp_full_match(token, '\d\d/[A-Za-z]{3}/[12]\d{3}:\d?\d:\d\d:\d\d([.,]\d+)?')
            THEN 'dmy_hms'
        WHEN regexp_full_match(token, '\d?\d:\d\d:\d\d([.,]\d+)?') THEN 'hms'
        WHEN regexp_full_match(token, '\d?\d:\d\d') THEN 'hm'
        WHEN regexp_full_match(token, '[+-](\d?\d|\d?\d:\d\d|\d{4})') THEN 'offset'
        ELSE '' END) AS classes
    FROM tokenized_lines JOIN routed_files USING (file_id)
), placed AS (
    SELECT *,
        least(list_position(classes, 'dmy'), list_position(classes, 'iso'),
            list_position(classes, 'dmy_hms')) AS date_at,
        CASE WHEN classes[date_at] <> 'dmy_hms'
            THEN least(list_position(classes, 'hms'), list_position(classes, 'hm')) END AS clock_at,
        list_position(classes, 'offset') AS offset_at
    FROM classed
)
SELECT *, CASE WHEN date_at IS NOT NULL THEN array_to_string(list_transform(
    list_sort([date_at, clock_at, offset_at]), lambda i: (i - 1) || ':' || classes[i]), ' ') END AS layout
FROM placed
