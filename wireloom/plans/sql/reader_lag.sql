SELECT reader_name, saved_offset, end_offset,
       count(*) FILTER (unread) AS unread_messages,
       coalesce(max(arrival) - min(arrival) FILTER (unread), 0) AS lag_seconds,
       coalesce(saved_offset >= 0 AND saved_offset < first_offset, false) AS expired
FROM (
    SELECT *, saved_offset IS NULL OR msg_offset >= saved_offset AS unread
    FROM messages
    JOIN (SELECT * EXCLUDE (held) FROM reader_partitions) USING (feed, topic, msg_partition)
    LEFT JOIN saved_offsets USING (reader_name)
)
GROUP BY reader_name, saved_offset, first_offset, end_offset
