WITH probes AS (
    SELECT *, count(sip) OVER (PARTITION BY bucket_start, host, port_class, sip) AS from_source
    FROM evidence
    WHERE scantype = 'direct'
)
SELECT bucket_start, host, port_class, count(*) AS probes, count(DISTINCT sip) AS sources,
       count(DISTINCT dport) AS ports, first(sip ORDER BY from_source DESC, sip) AS top_source,
       max(from_source) AS top_source_probes,
       sources >= 2 AND top_source_probes <= threshold AS distributed
FROM probes
GROUP BY bucket_start, host, port_class, threshold
