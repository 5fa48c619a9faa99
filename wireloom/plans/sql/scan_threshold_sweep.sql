WITH probe_groups AS (
    SELECT bucket_start, scantype, port_class, host, count(*) AS probes
    FROM scan_members
    WHERE conntype = 'allconn'
    GROUP BY ALL
),
choices AS (
    SELECT *, unnest([1, 2, 5, 10, 20, 40]) AS rate
    FROM (VALUES ('source', 'internal'), ('source', 'external'),
                 ('direct', 'internal'), ('direct', 'external')) AS kinds (scantype, port_class)
)
SELECT choices.scantype, choices.port_class, rate, count(probes) AS alerts,
       count(DISTINCT host) AS hosts, coalesce(sum(probes), 0)::BIGINT AS evidence_rows
FROM choices
LEFT JOIN probe_groups
  ON probe_groups.scantype = choices.scantype AND probe_groups.port_class = choices.port_class
 AND probes > 30 * rate
GROUP BY ALL
