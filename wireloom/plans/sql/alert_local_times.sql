WITH dated AS (
    SELECT *, make_timestamp(
        CASE WHEN alert_time BETWEEN 0 AND 253402300799 - 8 * 3600 THEN alert_time + 8 * 3600 END
        * 1000000) AS clock
    FROM alerts
)
SELECT topic, msg_partition, msg_offset, line_no, alert_time,
       if(abs(sent_time) >= 1e15, abs(sent_time) % 1000000, 0)::INT AS micros,
       strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time, strftime(clock, '%Y%m%d%H') AS hour_key,
       strftime(clock, '%M') AS minute_text, epoch(clock::DATE)::BIGINT - 8 * 3600 AS local_day_start
FROM dated
