WITH answered AS (
    SELECT sip, dip, dport,
           coalesce(try_cast(j ->> '$.ConnSt.PktUp' AS BIGINT), 0)
               + coalesce(try_cast(j ->> '$.ConnSt.PktDown' AS BIGINT), 0) AS sent,
           coalesce(try_cast(j ->> '$.Tcp.RetranUp' AS BIGINT), 0)
               + coalesce(try_cast(j ->> '$.Tcp.RetranDown' AS BIGINT), 0) AS resent,
           try_cast(j ->> '$.Tcp.SynAckDelay' AS BIGINT) AS delay
    FROM traffic
    WHERE proto = 'tcp' AND dip IN (FROM inside) AND dport IS NOT NULL
      AND handshake12 = 1 AND handshake23 = 1
)
SELECT dip, dport, count(*) AS connections, count(DISTINCT sip) AS clients,
       sum(sent)::BIGINT AS packets, sum(resent)::BIGINT AS retransmits,
       sum(resent) / nullif(sum(sent), 0) AS retransmit_rate,
       quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM answered
GROUP BY ALL
