SELECT host, count(*) FILTER (engine = 'IDS') AS ids_alerts,
       count(*) FILTER (engine = 'VDS') AS vds_alerts, count(*) FILTER (engine = 'WAF') AS waf_alerts,
       count(DISTINCT (engine, alert_class)) AS classes,
       min(alert_time) AS first_time, max(alert_time) AS last_time,
       first(engine ORDER BY alert_time DESC, engine, alert_class) AS last_engine,
       first(alert_class ORDER BY alert_time DESC, engine, alert_class) AS last_class
FROM (SELECT *, if(engine = 'VDS', src_ip, dest_ip) AS host FROM alerts WHERE live)
WHERE host IN (FROM inside)
GROUP BY host
