SELECT bucket_start, conntype, host, scantype, port_class, count(*) AS hits
FROM scan_members
GROUP BY bucket_start, conntype, host, scantype, port_class, threshold
HAVING conntype = 'semiconn' OR hits > threshold
