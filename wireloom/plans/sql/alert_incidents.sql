WITH gaps AS (
    SELECT *, alert_time - lag(alert_time)
        OVER (PARTITION BY engine, alert_class, src_ip, dest_ip ORDER BY alert_time) AS gap
    FROM alerts
    WHERE live
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 300)
        OVER (PARTITION BY engine, alert_class, src_ip, dest_ip ORDER BY alert_time) AS incident
    FROM gaps
)
SELECT engine, alert_class, src_ip, dest_ip, incident::INT AS incident_no,
       min(alert_time) AS first_time, max(alert_time) AS last_time, count(*) AS alerts,
       count(DISTINCT src_port) AS source_ports
FROM numbered
GROUP BY ALL
