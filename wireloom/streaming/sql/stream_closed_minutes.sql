WITH judged AS (
    SELECT *, arrival < minute_start - 60 AS early, arrival >= minute_start + 180 AS late,
           NOT (early OR late) AS on_time
    FROM flows
    WHERE end_time IS NOT NULL
)
SELECT minute_start, sum(if(on_time, up, 0))::BIGINT AS flow_up,
       sum(if(on_time, down, 0))::BIGINT AS flow_down, count(*) FILTER (on_time) AS sessions,
       count(*) FILTER (late) AS late_records, sum(if(late, up + down, 0))::BIGINT AS late_bytes,
       count(*) FILTER (early) AS early_records
FROM judged
GROUP BY ALL
