SELECT topic, msg_partition, resumed, start_offset, end_offset, messages,
       count(alert_time) FILTER (msg_offset >= start_offset) AS alerts,
       max(alert_time) FILTER (msg_offset >= start_offset) AS last_alert_time
FROM resume_points
LEFT JOIN alerts USING (topic, msg_partition)
WHERE resume_points.feed = 'alert'
GROUP BY ALL
