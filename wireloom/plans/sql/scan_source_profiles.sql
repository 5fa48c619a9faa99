SELECT bucket_start, host, port_class, count(*) AS probes, count(DISTINCT dip) AS targets,
       count(DISTINCT dport) AS ports, count(*) FILTER (handshake12 = 1) AS answered,
       if(targets > ports, 'host_sweep', 'port_sweep') AS shape
FROM evidence
WHERE conntype = 'allconn' AND scantype = 'source'
GROUP BY bucket_start, host, port_class
