SELECT feed, topic, msg_partition, msg_offset, line_no,
       CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
            WHEN j IS NULL THEN 'bad_json'
            WHEN json_type(j) != 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(j)) = 0 THEN 'empty_object'
            WHEN feed = 'alert' AND topic = 'ids-alert'
                 AND try_cast(j ->> '$.Time' AS BIGINT) IS NULL THEN 'no_time'
            WHEN feed = 'alert' AND topic IN ('vds-alert', 'waf-alert')
                 AND json_type(j, '$.Alert') IS DISTINCT FROM 'OBJECT' THEN 'no_alert'
       END AS reason,
       line
FROM lines
WHERE reason IS NOT NULL
UNION ALL
SELECT feed, topic, msg_partition, msg_offset, 0, 'no_payload', NULL
FROM messages
WHERE payload IS NULL
