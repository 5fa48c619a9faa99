WITH handshakes AS (
    SELECT sip, dip, time, j ->> '$.Ssl.Server.Cert.FileLocation.Signature' AS signature,
           nullif(j ->> '$.Ssl.Server.Cert.CommonName', '') AS name,
           try_cast(j ->> '$.Ssl.Server.Cert.NotAfter' AS BIGINT) AS expiry,
           try_cast(j ->> '$.Ssl.Server.Verfy' AS BOOLEAN) AS verified
    FROM traffic
    WHERE signature != ''
)
SELECT signature, min(name) AS common_name, min(expiry) AS not_after, count(*) AS connections,
       count(DISTINCT dip) AS servers, count(DISTINCT sip) AS clients,
       count(*) FILTER (NOT verified) AS failed_checks,
       count(*) FILTER (time > expiry) AS expired_uses,
       min(time) AS first_seen, max(time) AS last_seen
FROM handshakes
GROUP BY ALL
