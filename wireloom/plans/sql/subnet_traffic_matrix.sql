WITH zones AS (
    SELECT address,
           if(address IN (FROM inside), array_to_string(octets[:3], '.') || '.0/24', 'outside') AS name
    FROM ipv4
)
SELECT coalesce(src.name, 'other') AS src_zone, coalesce(dest.name, 'other') AS dest_zone, proto,
       sum(up)::BIGINT AS flow_up, sum(down)::BIGINT AS flow_down, count(*) AS sessions,
       count(DISTINCT (sip, dip)) FILTER (sip IS NOT NULL AND dip IS NOT NULL) AS host_pairs
FROM flows
LEFT JOIN zones AS src ON src.address = sip
LEFT JOIN zones AS dest ON dest.address = dip
GROUP BY ALL
