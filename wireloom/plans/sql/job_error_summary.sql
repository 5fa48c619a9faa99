WITH errors AS (
    SELECT upper(job) AS job_name, func, time,
           regexp_replace(string_split(message, chr(10))[1], '[0-9]+', '#', 'g') AS pattern
    FROM log_entries
    WHERE upper(log_level) IN ('ERROR', 'CRITICAL')
)
SELECT job_name, func, pattern, count(*) AS entries, min(time) AS first_time, max(time) AS last_time,
       max(in_hour) AS peak_hour_entries
FROM (
    SELECT *, count(time) OVER (PARTITION BY job_name, func, pattern, floor(time / 3600)) AS in_hour
    FROM errors
)
GROUP BY ALL
