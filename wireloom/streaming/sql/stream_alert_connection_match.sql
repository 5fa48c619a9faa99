SELECT alerts.topic, alerts.msg_partition, alerts.msg_offset, alerts.line_no,
       traffic.topic AS conn_topic, traffic.msg_partition AS conn_partition,
       traffic.msg_offset AS conn_offset, traffic.line_no AS conn_line_no, alert_class, alert_time,
       alert_time - traffic.time AS time_gap, up AS flow_up, down AS flow_down
FROM alerts
JOIN traffic
  ON sip = src_ip AND dip = dest_ip AND sport = src_port AND dport = dest_port
 AND traffic.proto = alerts.proto AND abs(alert_time - traffic.time) <= 60
WHERE engine = 'IDS'
