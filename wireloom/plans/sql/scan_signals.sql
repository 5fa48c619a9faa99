SELECT topic, msg_partition, msg_offset, line_no, bucket_start, port_class, sip, dip, dport,
       end_time - start_time AS seconds,
       coalesce(end_time - start_time < 1, false) AS over_at_once,
       greatest(coalesce(server_up, 0), coalesce(server_down, 0)) < 200 AS few_bytes,
       coalesce(server_packets, 0) < 5 AS few_packets,
       probe, half_open
FROM scan_records
