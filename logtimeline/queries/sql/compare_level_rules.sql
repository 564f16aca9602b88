WITH rules AS (
    SELECT *, list_distinct(coalesce(accept_levels, [])) AS entries FROM level_rules
), judged AS (
    SELECT rule_name, topic,
        len(entries) = 0 OR text IS NOT NULL
            AND len(list_filter(entries, lambda e: try(regexp_matches(text, e)))) = 0 AS spared,
        len(entries) = 0 OR coalesce(token_position >= 0 AND list_contains(entries, try(
            regexp_replace(tokens[token_position + 1], coalesce(clean_up_pattern, ''), '', 'g'))), false)
            AS accepted
    FROM rules JOIN messages ON series = 'responses'
    WHERE len(list_filter(list_append(entries, coalesce(clean_up_pattern, '')),
        lambda e: try(regexp_matches('', e)) IS NULL)) = 0
)
SELECT rule_name, topic, count(*) AS messages,
    count(*) FILTER (spared) AS kept_by_exclude,
    count(*) FILTER (accepted) AS kept_by_accept,
    count(*) FILTER (spared AND accepted) AS kept_by_both,
    count(*) FILTER (NOT spared AND NOT accepted) AS kept_by_neither
FROM judged
GROUP BY ALL
