WITH attacks AS (
    SELECT *, count(*) OVER (PARTITION BY day_start, src_ip, alert_class) AS of_class
    FROM alerts
    WHERE live AND engine != 'VDS' AND src_ip IS NOT NULL
),
sources AS (
    SELECT day_start, src_ip, count(*) AS alerts, count(*) FILTER (engine = 'IDS') AS ids_alerts,
           count(*) FILTER (engine = 'WAF') AS waf_alerts, count(DISTINCT dest_ip) AS targets,
           first(alert_class ORDER BY of_class DESC, alert_class) AS top_class
    FROM attacks
    GROUP BY ALL
)
SELECT day_start,
       row_number() OVER (PARTITION BY day_start ORDER BY alerts DESC, targets DESC, src_ip)::INT
           AS place,
       * EXCLUDE (day_start)
FROM sources
QUALIFY place <= 10
