SELECT CASE grouping(sip, proto) WHEN 3 THEN 'minute' WHEN 2 THEN 'minute_proto'
                                 WHEN 1 THEN 'minute_sip' ELSE 'minute_sip_proto' END AS key_set,
       minute_start, sip, proto, sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down,
       sum(up + down)::BIGINT AS flow_all, count(*) AS sessions
FROM flows
GROUP BY minute_start, CUBE (sip, proto)
