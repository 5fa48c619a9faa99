WITH judged AS (
    SELECT *, bool_or(live) OVER (PARTITION BY engine, src_ip, dest_ip, alert_class) AS known
    FROM alerts
)
SELECT engine, tag, task_id, count(*) AS alerts, min(alert_time) AS first_time,
       max(alert_time) AS last_time, count(DISTINCT (src_ip, dest_ip, alert_class)) AS findings,
       count(DISTINCT (src_ip, dest_ip, alert_class)) FILTER (NOT known) AS new_findings
FROM judged
WHERE NOT live
GROUP BY ALL
