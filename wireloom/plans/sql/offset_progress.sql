SELECT feed, topic, msg_partition, arrival - arrival % 3600 AS arrival_hour, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (gap > 0) AS gaps, coalesce(sum(gap), 0)::BIGINT AS missing_offsets
FROM (
    SELECT *, msg_offset - 1
        - lag(msg_offset) OVER (PARTITION BY feed, topic, msg_partition ORDER BY msg_offset) AS gap
    FROM messages
)
GROUP BY ALL
