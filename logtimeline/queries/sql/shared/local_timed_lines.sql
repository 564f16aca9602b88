-- The lines of the log files, each timed under its own layout with English or local month names.
WITH tokens AS (
    SELECT *,
        string_split(CASE month_lang
            WHEN 'de' THEN 'jan feb mär apr mai jun jul aug sep okt nov dez'
            WHEN 'pt' THEN 'jan fev mar abr mai jun jul ago set out nov dez' ELSE '' END, ' ') AS months,
        list_filter(tokens, lambda token: regexp_full_match(token, '[12]\d{3}-\d\d-\d\d|\d\d/([A-Za-z]{3}'
            || if(month_lang = 'de', '|(?i:mär)', '') || ')/[12]\d{3}(:\d?\d:\d\d:\d\d([.,]\d+)?)?'))[1] AS day,
        list_filter(tokens, lambda token: regexp_full_match(token, '\d?\d:\d\d(:\d\d([.,]\d+)?)?'))[1] AS clock,
        list_filter(tokens, lambda token: regexp_full_match(token, '[+-](\d?\d|\d?\d:\d\d|\d{4})'))[1] AS shift
    FROM tokenized_lines JOIN routed_files USING (file_id)
), parts AS (
    SELECT *, regexp_extract_all(day || ' ' || coalesce(clock, ''), '[\pL\d]+') AS p,
        regexp_extract(shift, '^(.)(\d\d?):?(\d\d)?\z', ['sign', 'h', 'm']) AS o
    FROM tokens
), numbers AS (
    SELECT *,
        CASE WHEN contains(day, '-') THEN try_strptime(day, '%Y-%m-%d') ELSE coalesce(
            try_strptime(p[3] || '-' || list_position(months, lower(p[2])) || '-' || p[1], '%Y-%m-%d'),
            try_strptime(p[3] || '-' || p[2] || '-' || p[1], '%Y-%b-%d')) END AS midnight,
        coalesce(p[4]::INT, 0) AS h, coalesce(p[5]::INT, 0) AS m, coalesce(p[6]::INT, 0) AS s,
        o.h::INT AS offset_h, coalesce(try_cast(o.m AS INT), 0) AS offset_m,
        midnight + to_seconds(h * 3600 + m * 60 + s) AS wall,
        to_timestamp(epoch(timezone(host_zone, wall - INTERVAL 1 DAY)) + 86400) AS by_old_offset
    FROM parts
)
SELECT file_id, line_no, dir_id, topic, series, host_name, file_name, modified_at, line_text, stripped,
    (CASE
        WHEN h > 23 OR m > 59 OR s > 59 OR offset_m > 59 OR offset_h * 60 + offset_m > 18 * 60 THEN NULL
        WHEN offset_h IS NOT NULL
            THEN epoch(wall) - (o.sign || '1')::INT * (offset_h * 3600 + offset_m * 60)
        WHEN timezone(host_zone, by_old_offset) = wall THEN epoch(by_old_offset)
        ELSE epoch(timezone(host_zone, wall)) END)::BIGINT AS epoch_s
FROM numbers
