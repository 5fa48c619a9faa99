SELECT coalesce(nullif(lower(job), ''), 'unknown') AS job_name,
       strftime(make_timestamp(time * 1000000), '%Y-%m-%d') AS log_date,
       hour(make_timestamp(time * 1000000))::INT AS log_hour, count(*) AS entries,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
       min(time) AS first_time, max(time) AS last_time
FROM log_entries
GROUP BY ALL
