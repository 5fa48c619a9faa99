WITH periods AS (
    SELECT *, 'hour' AS period, floor(minute_start / 3600)::BIGINT * 3600 AS period_start
    FROM stored_flow_counters
    UNION ALL
    SELECT *, 'day', floor(minute_start / 86400)::BIGINT * 86400 FROM stored_flow_counters
)
SELECT period, period_start, if(grouping(sip) = 1, 'all', 'source') AS scope, sip,
       coalesce(sum(flow) FILTER (direction = 'up'), 0)::BIGINT AS flow_up,
       coalesce(sum(flow) FILTER (direction = 'down'), 0)::BIGINT AS flow_down,
       coalesce(sum(flow) FILTER (proto = 'tcp'), 0)::BIGINT AS tcp_flow,
       coalesce(sum(sessions) FILTER (direction = 'up'), 0)::BIGINT AS sessions,
       count(DISTINCT minute_start) AS active_minutes
FROM periods
WHERE direction IN ('up', 'down')
GROUP BY period, period_start, ROLLUP (sip)
