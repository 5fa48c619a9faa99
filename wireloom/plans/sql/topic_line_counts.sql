WITH usable AS (
    SELECT feed, topic FROM alerts
    UNION ALL
    SELECT feed, topic
    FROM records
    WHERE feed = 'traffic' OR topic NOT IN ('ids-alert', 'vds-alert', 'waf-alert')
),
totals AS (
    SELECT feed, topic, coalesce(sum(len(string_split(payload, chr(10)))), 0)::BIGINT AS all_lines,
           count(*) FILTER (payload IS NULL) AS empty_messages
    FROM messages
    GROUP BY ALL
)
SELECT feed, topic, coalesce(good, 0) AS usable_lines, all_lines - usable_lines AS unusable_lines,
       empty_messages
FROM totals
LEFT JOIN (SELECT feed, topic, count(*) AS good FROM usable GROUP BY ALL) USING (feed, topic)
