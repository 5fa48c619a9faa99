WITH RECURSIVE reached (host, hops, origin) USING KEY (host) AS (
    SELECT DISTINCT src_ip, 0, src_ip FROM alerts WHERE engine = 'VDS' AND src_ip IN (FROM inside)
    UNION ALL
    SELECT dip, min(hops) + 1, min(origin)
    FROM reached
    JOIN lateral_links ON sip = host
    WHERE dip NOT IN (SELECT host FROM recurring.reached)
    GROUP BY dip
)
SELECT host, hops, origin
FROM reached
