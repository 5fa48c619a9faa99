WITH merged AS (
    SELECT bucket_start, conntype, host, scantype, min(scan_id) AS stored_id,
           sum(hits)::BIGINT AS total, sum(if(scan_id IS NULL, hits, 0))::BIGINT AS added
    FROM (FROM stored_scan_alerts UNION ALL BY NAME FROM firing_groups)
    GROUP BY ALL
)
SELECT bucket_start, conntype, host, scantype,
       coalesce(stored_id, (SELECT coalesce(max(scan_id), 0) FROM stored_scan_alerts) + row_number()
           OVER (PARTITION BY stored_id IS NULL
                 ORDER BY bucket_start, conntype, host NULLS FIRST, scantype)) AS scan_id,
       stored_id, total AS hits, added
FROM merged
