-- The access lines of the log files that spell a real time.
WITH matched AS (
    SELECT *, regexp_extract(stripped,
        '^([^ ]+) - ([^ ]+) \[(\d\d)/(\pL{3})/([12]\d{3}):([01]?\d|2[0-3]):([0-5]\d):([0-5]\d) '
            || '([+-](?:\d?\d|\d?\d:[0-5]\d|\d\d[0-5]\d))\] "([A-Z]+) (/[^ "]*) ([^ "]+)" '
            || '(\d{3}) (\d{1,12}|-)( "([^"]*)" "([^"]*)")?\z',
        ['ip', 'name', 'd', 'mon', 'y', 'h', 'm', 's', 'zone', 'method', 'uri', 'protocol',
            'status', 'size', 'tail', 'referrer', 'agent']) AS f
    FROM file_lines
), timed AS (
    SELECT *,
        list_position(string_split(CASE month_lang
            WHEN 'de' THEN 'jan feb mär apr mai jun jul aug sep okt nov dez'
            WHEN 'pt' THEN 'jan fev mar abr mai jun jul ago set out nov dez'
            ELSE 'jan feb mar apr may jun jul aug sep oct nov dec' END, ' '), lower(f.mon)) AS month_no,
        try(make_timestamp(f.y::INT, month_no, f.d::INT, f.h::INT, f.m::INT, f.s::INT)) AS wall,
        regexp_extract(f.zone, '^(.)(\d\d?):?(\d\d)?\z', ['sign', 'h', 'm']) AS o
    FROM matched
    WHERE f.ip <> ''
)
SELECT series, file_id, line_no, wall - to_minutes(offset_minutes) AS logged_at,
    f.ip AS client_ip, nullif(f.name, '-') AS user_name, f.method AS http_method, f.uri AS uri,
    coalesce(nullif(regexp_extract(f.uri, '^/([^?]*)', 1), ''), 'index') AS page,
    regexp_extract(f.uri, '(?s)\?(.*)', 1) AS param, f.protocol AS protocol,
    f.status::INT AS status_code, nullif(f.size, '-')::BIGINT AS bytes_sent,
    CASE WHEN f.tail <> '' THEN nullif(f.referrer, '-') END AS referrer,
    CASE WHEN f.tail <> '' THEN nullif(f.agent, '-') END AS agent
FROM (
    SELECT *, try((o.sign || '1')::INT * (o.h::INT * 60 + ('0' || o.m)::INT)) AS offset_minutes
    FROM timed
)
WHERE wall IS NOT NULL AND abs(offset_minutes) <= 18 * 60
