SELECT topic, msg_partition, msg_offset, line_no, alert_id, alert_time, alert_class,
       nullif(j ->> '$.Attack_type', '') AS attack_type, nullif(j ->> '$.Engine', '') AS engine,
       nullif(j ->> '$.Details', '') AS details, try_cast(j ->> '$.Severity' AS BIGINT) AS severity,
       src_ip, dest_ip, src_port, dest_port, proto,
       src_country, src_province, src_longitude, src_latitude,
       dest_country, dest_province, dest_longitude, dest_latitude
FROM alerts
WHERE topic = 'ids-alert'
