SELECT bucket_start, conntype, host, scantype,
       concat_ws(':', bucket_start, conntype, scantype, host) AS alert_id,
       count(*) AS hits, count(*) AS evidence_rows
FROM evidence
GROUP BY ALL
