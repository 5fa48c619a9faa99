SELECT span_start, sip, port_class, count(*) AS probes, min(time) AS first_time,
       max(time) AS last_time
FROM (
    SELECT *, floor(time / 10)::BIGINT * 10 - unnest([0, 10, 20]) AS span_start
    FROM scan_records
    WHERE probe AND sip IS NOT NULL AND time IS NOT NULL
)
GROUP BY span_start, sip, port_class, threshold
HAVING probes > threshold
