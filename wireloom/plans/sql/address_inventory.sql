WITH roles AS (
    SELECT sip AS address, true AS is_source, up AS sent, down AS received, time FROM traffic
    UNION ALL
    SELECT dip, false, down, up, time FROM traffic
)
SELECT address, number AS address_number, address IN (FROM inside) AS is_private,
       count(*) FILTER (is_source) AS as_source, count(*) FILTER (NOT is_source) AS as_destination,
       sum(sent)::BIGINT AS bytes_sent, sum(received)::BIGINT AS bytes_received,
       min(time) AS first_seen, max(time) AS last_seen
FROM roles
LEFT JOIN ipv4 USING (address)
WHERE address IS NOT NULL
GROUP BY address, number
