SELECT minute_start, proto, sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down,
       count(*) AS sessions
FROM flows
GROUP BY ALL
