WITH spans AS (
    SELECT dip, dport, proto, sip, start_time, end_time
    FROM traffic
    WHERE dip IN (FROM inside)
      AND dport IS NOT NULL AND end_time != 0 AND end_time >= start_time
),
-- The number of open connections can only peak in a second in which one starts.
peaks AS (
    SELECT dip, dport, proto, moment AS peak_time, count(*) AS peak_open,
           count(DISTINCT sip) AS peak_sources
    FROM (SELECT DISTINCT dip, dport, proto, start_time AS moment FROM spans)
    JOIN spans USING (dip, dport, proto)
    WHERE moment BETWEEN start_time AND end_time
    GROUP BY dip, dport, proto, moment
    QUALIFY row_number() OVER (PARTITION BY dip, dport, proto ORDER BY peak_open DESC, moment) = 1
),
covered AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY dip, dport, proto ORDER BY start_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM spans
)
SELECT dip, dport, proto, count(*) AS connections, peak_open, peak_time, peak_sources,
       sum(greatest(end_time - greatest(reached, start_time - 1), 0))::BIGINT AS busy_seconds
FROM covered JOIN peaks USING (dip, dport, proto)
GROUP BY ALL
