WITH sources AS (
    SELECT floor(minute_start / 3600)::BIGINT * 3600 AS hour_start, sip,
           sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down, count(*) AS sessions
    FROM flows
    GROUP BY ALL
),
shares AS (
    SELECT *, (flow_up + flow_down)
              / nullif(sum(flow_up + flow_down) OVER (PARTITION BY hour_start), 0) AS share
    FROM sources
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY flow_up + flow_down DESC, sip)::INT AS place,
       sip, flow_up, flow_down, sessions, share
FROM shares
WHERE sip IS NOT NULL
QUALIFY place <= 10
