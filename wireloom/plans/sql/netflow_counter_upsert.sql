SELECT minute_start, direction, sip, proto, coalesce(sum(flow), 0)::BIGINT AS flow,
       coalesce(sum(sessions), 0)::BIGINT AS sessions, min(counter_id) AS stored_id,
       CASE count(counter_id) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END
           AS outcome
FROM (FROM stored_flow_counters UNION ALL BY NAME FROM flow_counters)
GROUP BY ALL
