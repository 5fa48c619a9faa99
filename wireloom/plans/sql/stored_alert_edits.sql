-- Replays each alert's edits one by one.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY edit_id) AS step
    FROM (SELECT DISTINCT * FROM alert_edits)
),
states AS (
    SELECT 0::BIGINT AS step, target_table IS NOT NULL AS present, *
    FROM (SELECT alert_id FROM stored_alerts UNION SELECT alert_id FROM edits)
    LEFT JOIN stored_alerts USING (alert_id)
    UNION ALL
    SELECT step, CASE effect WHEN 'insert' THEN true WHEN 'delete' THEN false ELSE was.present END,
           was.alert_id,
           CASE effect WHEN 'insert' THEN edit.target_table
                       WHEN 'update' THEN coalesce(edit.target_table, was.target_table)
                       ELSE was.target_table END,
           CASE effect WHEN 'insert' THEN edit.alert_time
                       WHEN 'update' THEN coalesce(edit.alert_time, was.alert_time)
                       ELSE was.alert_time END,
           CASE effect WHEN 'insert' THEN edit.alert_class
                       WHEN 'update' THEN coalesce(edit.alert_class, was.alert_class)
                       ELSE was.alert_class END,
           CASE effect WHEN 'insert' THEN edit.severity
                       WHEN 'update' THEN coalesce(edit.severity, was.severity)
                       ELSE was.severity END,
           if(effect = 'insert', NULL, was.src_ip), if(effect = 'insert', NULL, was.dest_ip),
           if(effect = 'insert', NULL, was.dest_port), if(effect = 'insert', NULL, was.detail),
           if(effect = 'insert', NULL, was.verdict)
    FROM (
        SELECT was, edit, edit.step,
               if((edit.edit_kind = 'insert') != was.present, edit.edit_kind, 'none') AS effect
        FROM states AS was
        JOIN edits AS edit ON edit.alert_id = was.alert_id AND edit.step = was.step + 1
    )
)
SELECT * EXCLUDE (step, present)
FROM states
QUALIFY step = max(step) OVER (PARTITION BY alert_id) AND present
