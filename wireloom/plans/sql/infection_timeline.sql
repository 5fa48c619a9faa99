WITH RECURSIVE exposures (host, exposed_at, cause) USING KEY (host) AS (
    SELECT src_ip, min(alert_time), 'alert'
    FROM alerts
    WHERE engine = 'VDS' AND alert_time > 0 AND src_ip IN (FROM inside)
    GROUP BY src_ip
    UNION ALL
    SELECT dip, min(time), 'link'
    FROM exposures AS source
    JOIN lateral_links ON sip = source.host AND time >= source.exposed_at
    LEFT JOIN recurring.exposures AS known ON known.host = dip
    WHERE known.host IS NULL OR time < known.exposed_at
    GROUP BY dip
)
SELECT host, exposed_at, cause
FROM exposures
