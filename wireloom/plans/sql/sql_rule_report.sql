SELECT engine, alert_class, proto, private_target,
       if(dest_port IN (80, 443, 6, 17), 'internal', 'external') AS port_class, count(*) AS alerts,
       min(minute_start) AS first_minute,
       max(minute_start + if(alert_time - minute_start > 30, 30, 0)) AS last_bucket,
       min(number) AS least_source_number
FROM (
    SELECT *, floor(alert_time / 60)::BIGINT * 60 AS minute_start,
           coalesce(dest_ip IN (FROM inside), false) AS private_target
    FROM alerts
)
LEFT JOIN ipv4 ON address = src_ip
GROUP BY ALL
