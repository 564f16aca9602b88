WITH heads AS (
    SELECT *, ' ' || regexp_replace(array_to_string(tokens[:5], ' '), '[^\pL\pN_/:+,. -]', '', 'g') || ' '
        AS head
    FROM messages
), found AS (
    SELECT *,
        regexp_extract(head,
            ' (?:([12]\d{3}-\d\d-\d\d)|(\d\d/[A-Za-z]{3}/[12]\d{3})(?::(\d?\d:\d\d:\d\d)(?:[.,]\d+)?)?) ',
            ['iso', 'dmy', 'clock']) AS d,
        regexp_extract(head, ' (\d?\d:\d\d(?::\d\d(?:[.,]\d+)?)?) ', 1) AS clock,
        regexp_extract(regexp_extract(head, ' ([+-](?:\d?\d|\d?\d:\d\d|\d{4})) ', 1),
            '^(.)(\d\d?):?([0-5]\d)?\z', ['sign', 'h', 'm']) AS o
    FROM heads
), numbers AS (
    SELECT *, coalesce(try_strptime(d.iso, '%Y-%m-%d'), try_strptime(d.dmy, '%d/%b/%Y')) AS midnight,
        regexp_extract_all(coalesce(nullif(d.clock, ''), clock) || ' 0 0 0', '\d+')[:3]::INT[] AS c,
        try((o.sign || '1')::INT * (o.h::INT * 60 + ('0' || o.m)::INT)) AS offset_minutes
    FROM found
), timed AS (
    SELECT *,
        CASE WHEN c[1] < 24 AND c[2] < 60 AND c[3] < 60 AND abs(offset_minutes) <= 18 * 60 THEN
            epoch_us(midnight + to_seconds(c[1] * 3600 + (c[2] - offset_minutes) * 60 + c[3]))
        END AS line_us,
        CASE WHEN line_us IS NOT NULL THEN 'line' WHEN dated THEN 'micros'
            WHEN stamp_us BETWEEN 1000000000000 AND 9999999999999 THEN 'millis'
            ELSE 'arrival' END AS time_source,
        CASE time_source WHEN 'line' THEN line_us WHEN 'micros' THEN stamp_us
            WHEN 'millis' THEN stamp_us * 1000 ELSE arrived_us END AS event_us
    FROM numbers
)
SELECT topic, partition_no, msg_offset, stamp_us, make_timestamp(event_us) AS event_time, time_source
FROM timed
WHERE abs(event_us::HUGEINT - stamp_us) >= 1000000
