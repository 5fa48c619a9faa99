SELECT 'IDS' AS job, 'alert_ids' AS table_name, count(*) AS row_count FROM alerts WHERE engine = 'IDS'
UNION ALL
SELECT 'VDS', 'alert_vds', count(*) FROM alerts WHERE engine = 'VDS' AND live
UNION ALL
SELECT 'VDS', 'alert_vds_offline', count(*) FROM alerts WHERE engine = 'VDS' AND NOT live
UNION ALL
SELECT 'WAF', 'alert_waf', count(*) FROM alerts WHERE engine = 'WAF' AND live
UNION ALL
SELECT 'WAF', 'alert_waf_offline', count(*) FROM alerts WHERE engine = 'WAF' AND tag = 'offline'
UNION ALL
SELECT 'WAF', 'alert_waf_offline_rule', count(*) FROM alerts WHERE engine = 'WAF' AND tag = 'rule'
UNION ALL
SELECT 'FLOW', 'netflow', count(*) FROM flow_counters
UNION ALL
SELECT 'SCAN', 'alert_portscan', count(DISTINCT (bucket_start, conntype, host, scantype))
FROM evidence
UNION ALL
SELECT 'SCAN', 'portscan_xdr', count(*) FROM evidence
