WITH fired AS (
    SELECT *, try_cast(j ->> '$.Alert.Rule.Id' AS BIGINT) AS rule_id,
           nullif(j ->> '$.Alert.Uri', '') AS uri
    FROM alerts
    WHERE engine = 'WAF'
)
SELECT rule_id, min(nullif(j ->> '$.Alert.Rule.File', '')) AS rule_file,
       count(*) FILTER (live) AS live_alerts, count(*) FILTER (tag = 'offline') AS offline_alerts,
       count(*) FILTER (tag = 'rule') AS rule_test_alerts,
       max(try_cast(j ->> '$.Alert.Severity' AS BIGINT)) AS max_severity,
       count(DISTINCT src_ip) AS sources,
       count(DISTINCT nullif(lower(j ->> '$.Alert.Hostname'), '')) AS hostnames,
       first(uri ORDER BY uses DESC, uri) AS top_uri
FROM (SELECT *, count(uri) OVER (PARTITION BY rule_id, uri) AS uses FROM fired)
GROUP BY rule_id
