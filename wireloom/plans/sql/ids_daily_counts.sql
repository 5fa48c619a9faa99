SELECT day_start,
       count(*) FILTER (alert_class = 'privilege_gain') AS privilege_gain,
       count(*) FILTER (alert_class = 'ddos') AS ddos,
       count(*) FILTER (alert_class = 'information_leak') AS information_leak,
       count(*) FILTER (alert_class = 'web_attack') AS web_attack,
       count(*) FILTER (alert_class = 'application_attack') AS application_attack,
       count(*) FILTER (alert_class = 'candc') AS candc,
       count(*) FILTER (alert_class = 'malware') AS malware,
       count(*) FILTER (alert_class = 'misc_attack') AS misc_attack,
       count(*) FILTER (alert_class = 'other') AS other
FROM alerts
WHERE engine = 'IDS' AND live
GROUP BY day_start
