SELECT topic, msg_partition, msg_offset, line_no, alert_id,
       CASE tag WHEN 'offline' THEN 'alert_waf_offline' WHEN 'rule' THEN 'alert_waf_offline_rule'
                ELSE 'alert_waf' END AS alert_table,
       record_table, alert_time, task_id, alert_class AS attack,
       coalesce(array_to_string(j ->> '$.Alert.Tags[*]', '_'), '') AS tags,
       try_cast(j ->> '$.Alert.Severity' AS BIGINT) AS severity,
       nullif(j ->> '$.Alert.Hostname', '') AS hostname,
       nullif(j ->> '$.Alert.Rev', '') AS rev,
       nullif(j ->> '$.Alert.Uri', '') AS uri,
       try_cast(j ->> '$.Alert.Maturity' AS BIGINT) AS maturity,
       nullif(j ->> '$.Alert.Version', '') AS version,
       nullif(j ->> '$.Alert.Msg', '') AS msg,
       nullif(j ->> '$.Alert.Client', '') AS client,
       nullif(j ->> '$.Alert.Ref', '') AS ref,
       nullif(j ->> '$.Alert.Unique_id', '') AS unique_id,
       try_cast(j ->> '$.Alert.Accuracy' AS BIGINT) AS accuracy,
       nullif(j ->> '$.Alert.Rule.Data', '') AS rule_data,
       try_cast(j ->> '$.Alert.Rule.Line' AS BIGINT) AS rule_line,
       nullif(j ->> '$.Alert.Rule.Ver', '') AS rule_ver,
       try_cast(j ->> '$.Alert.Rule.Id' AS BIGINT) AS rule_id,
       nullif(j ->> '$.Alert.Rule.File', '') AS rule_file,
       src_ip, dest_ip, src_port, dest_port, proto,
       nullif(j ->> '$.Http.Request', '') AS request,
       nullif(j ->> '$.Http.Response', '') AS response,
       src_country, src_province, src_longitude, src_latitude,
       dest_country, dest_province, dest_longitude, dest_latitude
FROM alerts
WHERE engine = 'WAF'
