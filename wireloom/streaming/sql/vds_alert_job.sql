SELECT topic, msg_partition, msg_offset, line_no, alert_id,
       if(tag = 'offline', 'alert_vds_offline', 'alert_vds') AS alert_table,
       record_table, alert_time, task_id,
       nullif(j ->> '$.Alert.Threatname', '') AS threatname,
       nullif(j ->> '$.Alert.Local_threatname', '') AS local_threatname,
       nullif(j ->> '$.Alert.Local_vtype', '') AS local_vtype,
       nullif(j ->> '$.Alert.Local_platfrom', '') AS local_platfrom,
       nullif(j ->> '$.Alert.Local_vname', '') AS local_vname,
       nullif(j ->> '$.Alert.Local_extent', '') AS local_extent,
       nullif(j ->> '$.Alert.Local_enginetype', '') AS local_enginetype,
       nullif(j ->> '$.Alert.Local_logtype', '') AS local_logtype,
       nullif(j ->> '$.Alert.Local_engineip', '') AS local_engineip,
       src_ip, dest_ip, src_port, dest_port, proto,
       nullif(j ->> '$.App.File', '') AS app_file,
       nullif(j ->> '$.Http.Url', '') AS http_url,
       src_country, src_province, src_longitude, src_latitude,
       dest_country, dest_province, dest_longitude, dest_latitude
FROM alerts
WHERE engine = 'VDS'
