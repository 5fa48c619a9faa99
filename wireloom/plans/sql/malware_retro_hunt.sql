WITH findings AS (
    SELECT src_ip, alert_time, j ->> '$.App.FileLocation.Signature' AS signature,
           nullif(j ->> '$.Alert.Threatname', '') AS name
    FROM alerts
    WHERE engine = 'VDS' AND signature != ''
),
flagged AS (
    SELECT signature, first(name ORDER BY uses DESC, name) AS threatname,
           min(alert_time) AS first_flagged, list(src_ip) AS alerted_hosts
    FROM (SELECT *, count(name) OVER (PARTITION BY signature, name) AS uses FROM findings)
    GROUP BY signature
)
SELECT signature, sip, count(*) AS transfers, min(time) AS first_transfer, threatname,
       first_flagged, list_contains(alerted_hosts, sip) AS alerted
FROM traffic
JOIN flagged ON signature = (j ->> '$.App.FileLocation.Signature')
WHERE sip IS NOT NULL
GROUP BY ALL
