SELECT engine, day_start, alert_class, count(*) AS alerts, count(*) AS records,
       count(*) FILTER (live) AS counted
FROM alerts
WHERE engine != 'IDS'
GROUP BY ALL
