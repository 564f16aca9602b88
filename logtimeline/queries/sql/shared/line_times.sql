-- The time of each line under every layout that occurs in its directory, where it has one.
WITH parts AS (
    SELECT file_id, line_no, l.layout, host_zone,
        regexp_extract_all(tokens[l.date_at] || ' ' || coalesce(tokens[l.clock_at], ''), '[[:alnum:]]+') AS p,
        classes[l.date_at] = 'iso' AS iso,
        regexp_extract(tokens[l.offset_at], '^(.)(\d\d?):?(\d\d)?\z', ['sign', 'h', 'm']) AS o
    FROM file_lines
    JOIN (
        SELECT DISTINCT dir_id, layout, date_at, clock_at, offset_at,
            classes[date_at] AS date_class, classes[clock_at] AS clock_class
        FROM file_lines
    ) l USING (dir_id)
    WHERE classes[l.date_at] = date_class
        AND (l.clock_at IS NULL OR classes[l.clock_at] = clock_class)
        AND (l.offset_at IS NULL OR classes[l.offset_at] = 'offset')
), numbers AS (
    SELECT *,
        CASE WHEN iso THEN try_strptime(p[1] || '-' || p[2] || '-' || p[3], '%Y-%m-%d')
            ELSE try_strptime(p[3] || '-' || p[2] || '-' || p[1], '%Y-%b-%d') END AS midnight,
        coalesce(p[4]::INT, 0) AS h, coalesce(p[5]::INT, 0) AS m, coalesce(p[6]::INT, 0) AS s,
        o.h::INT AS offset_h, coalesce(try_cast(o.m AS INT), 0) AS offset_m,
        midnight + to_seconds(h * 3600 + m * 60 + s) AS wall,
        to_timestamp(epoch(timezone(host_zone, wall - INTERVAL 1 DAY)) + 86400) AS by_old_offset
    FROM parts
)
SELECT file_id, line_no, layout, (CASE
    WHEN offset_h IS NOT NULL
        THEN epoch(wall) - (o.sign || '1')::INT * (offset_h * 3600 + offset_m * 60)
    WHEN timezone(host_zone, by_old_offset) = wall THEN epoch(by_old_offset)
    ELSE epoch(timezone(host_zone, wall)) END)::BIGINT AS epoch_s
FROM numbers
WHERE wall IS NOT NULL AND h < 24 AND m < 60 AND s < 60
    AND offset_m < 60 AND coalesce(offset_h, 0) * 60 + offset_m <= 18 * 60
