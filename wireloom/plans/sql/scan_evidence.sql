SELECT topic, msg_partition, msg_offset, line_no, conntype, scantype, bucket_start, host, port_class,
       coalesce(time, 0) AS time, sip AS conn_sip, dip AS conn_dip, sport AS conn_sport,
       dport AS conn_dport, proto AS conn_proto, start_time AS ctime_start, end_time AS ctime_end,
       server_up AS sst_flup, server_down AS sst_fld, server_packets AS sst_pktup,
       handshake12 AS tcp_hndshk12, handshake23 AS tcp_hndshk23
FROM evidence
