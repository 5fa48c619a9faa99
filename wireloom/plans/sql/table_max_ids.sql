SELECT table_name, coalesce(max(alert_id), 0) AS max_id, count(alert_id) AS row_count
FROM unnest(['alert_ids', 'alert_vds', 'alert_vds_offline', 'alert_waf', 'alert_waf_offline',
             'alert_waf_offline_rule']) AS listed (table_name)
LEFT JOIN stored_alerts ON target_table = table_name
GROUP BY table_name
UNION ALL
SELECT 'netflow', coalesce(max(counter_id), 0), count(*) FROM stored_flow_counters
UNION ALL
SELECT 'alert_portscan', coalesce(max(scan_id), 0), count(*) FROM stored_scan_alerts
