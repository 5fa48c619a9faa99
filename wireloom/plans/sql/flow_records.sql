SELECT topic, msg_partition, msg_offset, line_no, minute_start, end_time, proto, sip, dip,
       up AS flow_up, down AS flow_down
FROM flows
