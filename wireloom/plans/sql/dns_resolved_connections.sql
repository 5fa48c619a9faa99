WITH dated AS (
    SELECT *, nullif(lower(j ->> '$.Dns.Domain'), '') AS asked
    FROM traffic
    WHERE sip IS NOT NULL AND time IS NOT NULL
),
answers AS (
    SELECT sip AS asker, time AS answered_at, asked AS domain,
           unnest(j ->> '$.Dns.Ips[*]') AS address
    FROM dated
    WHERE asked IS NOT NULL
)
SELECT topic, msg_partition, msg_offset, line_no, sip, dip, time AS conn_time, domain,
       time - answered_at AS answer_age
FROM dated
LEFT JOIN answers ON asker = sip AND address = dip AND time - answered_at BETWEEN 0 AND 300
WHERE asked IS NULL AND dip IS NOT NULL AND dip NOT IN (FROM inside)
QUALIFY row_number() OVER (
    PARTITION BY topic, msg_partition, msg_offset, line_no ORDER BY answered_at DESC, domain) = 1
