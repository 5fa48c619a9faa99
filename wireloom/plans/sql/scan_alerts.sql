SELECT bucket_start, conntype, host, scantype, port_class, hits
FROM firing_groups
