WITH minutes AS (
    SELECT sip, minute_start, sum(up)::BIGINT AS flow_up
    FROM flows
    WHERE sip IS NOT NULL AND end_time IS NOT NULL
    GROUP BY ALL
)
SELECT own.sip, own.minute_start, own.flow_up,
       count(*) AS baseline_minutes, avg(earlier.flow_up) AS baseline_mean
FROM minutes AS own
JOIN minutes AS earlier
  ON earlier.sip = own.sip AND own.minute_start - earlier.minute_start BETWEEN 60 AND 1800
GROUP BY own.sip, own.minute_start, own.flow_up
HAVING count(*) >= 3 AND own.flow_up * count(*) > 10 * sum(earlier.flow_up)
