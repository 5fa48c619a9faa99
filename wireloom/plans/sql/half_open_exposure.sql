WITH visits AS (
    SELECT *, coalesce(time, 0) AS seen_at FROM scan_records WHERE dport IS NOT NULL
),
probes AS (
    SELECT *, EXISTS (
        FROM visits AS later
        WHERE later.sip = visits.sip AND later.dip = visits.dip AND later.dport = visits.dport
          AND later.handshake12 = 1 AND later.handshake23 = 1 AND later.seen_at > visits.seen_at
    ) AS came_back
    FROM visits
    WHERE half_open
)
SELECT dip, dport, count(*) AS half_open, count(DISTINCT sip) AS sources,
       count(DISTINCT sip) FILTER (came_back) AS returned_sources,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM probes
GROUP BY ALL
