SELECT day_start,
       count(*) FILTER (alert_class = 'backdoor') AS backdoor,
       count(*) FILTER (alert_class = 'trojan') AS trojan,
       count(*) FILTER (alert_class = 'risktool') AS risktool,
       count(*) FILTER (alert_class = 'spyware') AS spyware,
       count(*) FILTER (alert_class = 'malware') AS malware,
       count(*) FILTER (alert_class = 'virus') AS virus,
       count(*) FILTER (alert_class = 'worm') AS worm,
       count(*) FILTER (alert_class = 'joke') AS joke,
       count(*) FILTER (alert_class = 'adware') AS adware,
       count(*) FILTER (alert_class = 'hacktool') AS hacktool,
       count(*) FILTER (alert_class = 'exploit') AS exploit,
       count(*) FILTER (alert_class = 'other') AS other
FROM alerts
WHERE engine = 'VDS' AND live
GROUP BY day_start
