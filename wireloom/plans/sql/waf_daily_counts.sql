SELECT day_start,
       count(*) FILTER (alert_class = 'disclosure') AS disclosure,
       count(*) FILTER (alert_class = 'ddos') AS ddos,
       count(*) FILTER (alert_class = 'reputation_ip') AS reputation_ip,
       count(*) FILTER (alert_class = 'lfi') AS lfi,
       count(*) FILTER (alert_class = 'sqli') AS sqli,
       count(*) FILTER (alert_class = 'xss') AS xss,
       count(*) FILTER (alert_class = 'injection_php') AS injection_php,
       count(*) FILTER (alert_class = 'generic') AS generic,
       count(*) FILTER (alert_class = 'rce') AS rce,
       count(*) FILTER (alert_class = 'protocol') AS protocol,
       count(*) FILTER (alert_class = 'rfi') AS rfi,
       count(*) FILTER (alert_class = 'fixation') AS fixation,
       count(*) FILTER (alert_class = 'scaning') AS scaning,
       count(*) FILTER (alert_class = 'other') AS other
FROM alerts
WHERE engine = 'WAF' AND live
GROUP BY day_start
