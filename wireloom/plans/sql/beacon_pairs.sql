WITH moments AS (
    SELECT DISTINCT sip, dip, dport, time
    FROM traffic
    WHERE time IS NOT NULL AND dport IS NOT NULL AND dip IS NOT NULL
      AND sip IN (FROM inside) AND dip NOT IN (FROM inside)
),
gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY sip, dip, dport ORDER BY time) AS gap FROM moments
)
SELECT sip, dip, dport, count(*) AS contacts, period,
       count(*) FILTER (10 * abs(gap - period) <= period) AS regular_gaps,
       min(time) AS first_seen, max(time) AS last_seen
FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY sip, dip, dport) AS period FROM gaps)
GROUP BY sip, dip, dport, period
HAVING contacts >= 10 AND period >= 30 AND 5 * regular_gaps >= 4 * count(gap)
