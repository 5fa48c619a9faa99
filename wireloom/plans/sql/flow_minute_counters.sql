SELECT minute_start, sip, proto, direction, flow, sessions
FROM flow_counters
