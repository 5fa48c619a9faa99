SELECT engine, alert_time, alert_class, src_ip, dest_ip,
       coalesce(src_ip IN (FROM inside), false) AS src_private,
       coalesce(dest_ip IN (FROM inside), false) AS dest_private, tag, title, hits
FROM (
    SELECT engine, alert_time, alert_class, src_ip, dest_ip, tag,
           nullif(CASE engine WHEN 'IDS' THEN j ->> '$.Details'
                              WHEN 'VDS' THEN j ->> '$.Alert.Threatname'
                              ELSE j ->> '$.Alert.Msg' END, '') AS title,
           1::BIGINT AS hits
    FROM alerts
    UNION ALL
    SELECT 'SCAN', bucket_start, conntype, if(scantype = 'source', host, NULL),
           if(scantype = 'direct', host, NULL), 'online', port_class, hits
    FROM firing_groups
)
