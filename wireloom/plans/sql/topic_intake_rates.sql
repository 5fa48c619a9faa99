SELECT watch_id, topic, msg_partition, check_time - check_time % 3600 AS hour_start,
       count(*) AS steps, count(*) FILTER (rise < 0) AS resets,
       coalesce(sum(rise) FILTER (rise >= 0), 0)::BIGINT AS messages,
       max(rise / elapsed) FILTER (rise >= 0) AS peak_rate
FROM offset_steps
GROUP BY ALL
