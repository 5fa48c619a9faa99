WITH originals AS (
    SELECT DISTINCT ON (topic, payload) topic, msg_partition, msg_offset FROM traffic_messages
)
SELECT minute_start, proto, sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down,
       count(*) AS sessions
FROM flows
JOIN originals USING (topic, msg_partition, msg_offset)
GROUP BY ALL
