SELECT topic, arrival - arrival % 3600 AS arrival_hour,
       CASE WHEN delay < 0 THEN 'early' WHEN delay <= 59 THEN 'prompt'
            WHEN delay <= 599 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS records, sum(up + down)::BIGINT AS flow_all,
       count(DISTINCT minute_start) AS minutes_touched, max(delay) AS max_delay
FROM (SELECT *, arrival - end_time AS delay FROM flows WHERE end_time IS NOT NULL)
GROUP BY ALL
