SELECT ['netflow', 'netflowipd', 'netflowdp', 'netflowd', 'netflowipp', 'netflowip', 'netflowp']
           [grouping(direction, sip, proto) + 1] AS counter_table,
       minute_start, direction, sip, proto, sum(flow)::BIGINT AS flow,
       if(grouping(direction, sip, proto) = 0, sum(sessions), NULL)::BIGINT AS sessions
FROM flow_counters
GROUP BY minute_start, CUBE (direction, sip, proto)
HAVING grouping(direction, sip, proto) < 7
