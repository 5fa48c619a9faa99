SELECT topic, msg_partition, msg_offset, line_no, engine, alert_class, src_ip, dest_ip, alert_time,
       count(*) AS scan_groups, sum(hits)::BIGINT AS scan_hits, max(bucket_start) AS last_bucket
FROM alerts
JOIN firing_groups ON host = src_ip AND alert_time - bucket_start BETWEEN 0 AND 3600
WHERE live AND engine != 'VDS' AND scantype = 'source'
GROUP BY ALL
