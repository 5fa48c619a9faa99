WITH probes AS (
    SELECT *, count(*) OVER (PARTITION BY sip, bucket_start) AS in_bucket
    FROM scan_records
    WHERE probe AND sip IS NOT NULL AND NOT EXISTS (
        FROM firing_groups WHERE conntype = 'allconn' AND scantype = 'source' AND host = sip)
)
SELECT sip, count(*) AS probes, count(DISTINCT (dip, dport)) FILTER (dport IS NOT NULL) AS services,
       count(DISTINCT dip) AS targets, count(DISTINCT bucket_start) AS buckets,
       min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       max(in_bucket) AS peak_probes
FROM probes
GROUP BY sip
HAVING services >= 100
