WITH runs AS (
    SELECT *, count(*) FILTER (NOT stuck) OVER (PARTITION BY watch_id ORDER BY checked_at) AS run
    FROM checks
),
idle AS (
    SELECT *, row_number() OVER so_far AS idle_checks, min(check_time) OVER so_far AS idle_since
    FROM runs
    WHERE stuck
    WINDOW so_far AS (PARTITION BY watch_id, run ORDER BY checked_at)
)
SELECT watch_id, row_number() OVER (PARTITION BY watch_id ORDER BY checked_at)::INT AS alarm_no,
       job, check_time AS alarm_check, idle_since, idle_checks, mark AS sink_max_id
FROM idle
WHERE idle_checks % 60 = 0
