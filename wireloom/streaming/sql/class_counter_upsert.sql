SELECT engine, day_start, alert_class, coalesce(sum(amount), 0)::BIGINT AS alerts,
       count(*) FILTER (is_new) AS added
FROM (
    SELECT engine, day_start, alert_class, alerts AS amount, false AS is_new FROM stored_class_counts
    UNION ALL
    SELECT engine, day_start, alert_class, 1, true FROM alerts WHERE live
)
GROUP BY ALL
