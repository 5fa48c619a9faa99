WITH judged AS (
    SELECT *, stuck AND EXISTS (
        FROM offset_steps AS step
        WHERE step.watch_id = checks.watch_id AND step.checked_at = checks.checked_at AND rise != 0
    ) AS failing
    FROM checks
),
runs AS (
    SELECT *, count(*) FILTER (NOT failing) OVER (PARTITION BY watch_id ORDER BY checked_at) AS run
    FROM judged
)
SELECT watch_id, row_number() OVER (PARTITION BY watch_id ORDER BY run)::INT AS stall_no,
       first(job ORDER BY checked_at) AS job, min(check_time) AS first_check,
       list(check_time ORDER BY checked_at)[3] AS alarm_check, max(check_time) AS last_check,
       count(*) AS checks, first(mark ORDER BY checked_at) AS sink_max_id
FROM runs
WHERE failing
GROUP BY watch_id, run
HAVING count(*) >= 3
