WITH gaps AS (
    SELECT *, end_time - lag(end_time) OVER (PARTITION BY sip ORDER BY end_time) AS gap
    FROM flows
    WHERE sip IS NOT NULL AND end_time IS NOT NULL
)
SELECT sip, min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS connections,
       count(*) FILTER (proto = 'tcp') AS tcp_connections,
       sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down
FROM (
    SELECT *, count(*) FILTER (gap >= 300) OVER (PARTITION BY sip ORDER BY end_time) AS session_no
    FROM gaps
)
GROUP BY sip, session_no
