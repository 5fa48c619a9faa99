WITH listed AS (
    SELECT *, [name FOR name IN list_distinct(j ->> '$.Alert.Tags[*]') IF name != ''] AS names
    FROM alerts
    WHERE engine = 'WAF' AND live
)
SELECT day_start, rule_tag, count(*) AS alerts, count(DISTINCT src_ip) AS sources,
       count(DISTINCT try_cast(j ->> '$.Alert.Rule.Id' AS BIGINT)) AS rules
FROM (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS rule_tag FROM listed)
GROUP BY ALL
