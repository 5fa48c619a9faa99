SELECT lower(job) || '-log' AS log_topic,
       CASE upper(log_level) WHEN 'CRITICAL' THEN 5 WHEN 'ERROR' THEN 4 ELSE 3 END AS level_no,
       concat(logged_at, ' ', log_level, ' ', func, ' ', message) AS line
FROM job_logs
WHERE upper(job) IN ('IDS', 'VDS', 'WAF', 'FLOW', 'SCAN')
  AND upper(log_level) IN ('CRITICAL', 'ERROR', 'WARNING')
