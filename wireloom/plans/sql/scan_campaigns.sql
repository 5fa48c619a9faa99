WITH buckets AS (
    SELECT conntype, scantype, host, bucket_start, sum(hits)::BIGINT AS bucket_hits,
           bucket_start - lag(bucket_start)
               OVER (PARTITION BY conntype, scantype, host ORDER BY bucket_start) AS gap
    FROM firing_groups
    GROUP BY conntype, scantype, host, bucket_start
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300)
        OVER (PARTITION BY conntype, scantype, host ORDER BY bucket_start) AS campaign
    FROM buckets
)
SELECT conntype, scantype, host, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       count(*) AS buckets, sum(bucket_hits)::BIGINT AS hits,
       first(bucket_start ORDER BY bucket_hits DESC, bucket_start) AS peak_bucket,
       max(bucket_hits) AS peak_hits
FROM numbered
GROUP BY conntype, scantype, host, campaign
