-- Lines, records, flows, scan groups, alerts and listing entries, in DuckDB's dialect.
WITH messages AS NOT MATERIALIZED (
    SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival
    FROM (
        SELECT 'traffic' AS feed, * FROM traffic_messages
        UNION ALL BY NAME
        SELECT 'alert' AS feed, * FROM alert_messages
    )
),
lines AS NOT MATERIALIZED (
    -- DuckDB's parser tolerates a comma before a closing bracket; strict JSON does not.
    SELECT *,
           CASE WHEN json_valid(line) AND NOT regexp_matches(
               regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|NaN|Inf')
           THEN line::JSON END AS j
    FROM (
        SELECT feed, topic, msg_partition, msg_offset, arrival,
               generate_subscripts(string_split(payload, chr(10)), 1)::INT AS line_no,
               unnest(string_split(payload, chr(10))) AS line
        FROM messages
    )
),
records AS NOT MATERIALIZED (
    SELECT *,
           try_cast(j ->> '$.Time' AS BIGINT) AS sent_time,
           try_cast(j ->> '$.ConnTime.Start' AS BIGINT) AS sent_start,
           try_cast(j ->> '$.ConnTime.End' AS BIGINT) AS sent_end,
           if(abs(sent_time) >= 1e15, sent_time // 1000000, sent_time) AS time,
           if(abs(sent_start) >= 1e15, sent_start // 1000000, sent_start) AS start_time,
           if(abs(sent_end) >= 1e15, sent_end // 1000000, sent_end) AS end_time
    FROM lines
    WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0
),
traffic AS (
    SELECT *,
           nullif(j ->> '$.Conn.Sip', '') AS sip,
           nullif(j ->> '$.Conn.Dip', '') AS dip,
           try_cast(j ->> '$.Conn.Sport' AS BIGINT) AS sport,
           try_cast(j ->> '$.Conn.Dport' AS BIGINT) AS dport,
           if((j ->> '$.Conn.Proto') = '6', 'tcp', 'udp') AS proto,
           try_cast(j ->> '$.ConnSt.FlowUp' AS BIGINT) AS sent_up,
           try_cast(j ->> '$.ConnSt.FlowDown' AS BIGINT) AS sent_down,
           coalesce(sent_up, 0) AS up,
           coalesce(sent_down, 0) AS down,
           try_cast(j ->> '$.ServSt.FlowUp' AS BIGINT) AS server_up,
           try_cast(j ->> '$.ServSt.FlowDown' AS BIGINT) AS server_down,
           try_cast(j ->> '$.ServSt.PktUp' AS BIGINT) AS server_packets,
           try_cast(j ->> '$.Tcp.Handshake12' AS BOOLEAN)::INT AS handshake12,
           try_cast(j ->> '$.Tcp.Handshake23' AS BOOLEAN)::INT AS handshake23
    FROM records
    WHERE feed = 'traffic'
),
alerts AS (
    SELECT *,
           upper(topic[:3]) AS engine,
           coalesce(time, 0) AS alert_time,
           floor(alert_time / 86400)::BIGINT * 86400 AS day_start,
           nullif(if(engine = 'IDS', j ->> '$.Src_ip', j ->> '$.Conn.Sip'), '') AS src_ip,
           nullif(if(engine = 'IDS', j ->> '$.Dest_ip', j ->> '$.Conn.Dip'), '') AS dest_ip,
           try_cast(if(engine = 'IDS', j ->> '$.Src_port', j ->> '$.Conn.Sport') AS BIGINT)
               AS src_port,
           try_cast(if(engine = 'IDS', j ->> '$.Dest_port', j ->> '$.Conn.Dport') AS BIGINT)
               AS dest_port,
           if(if(engine = 'IDS', j ->> '$.Proto', j ->> '$.Conn.Proto') = '6', 'tcp', 'udp')
               AS proto,
           json_extract(j, if(engine = 'IDS', '$.Src_ip_info', '$.Conn.SipInfo')) AS src_geo,
           json_extract(j, if(engine = 'IDS', '$.Dest_ip_info', '$.Conn.DipInfo')) AS dest_geo,
           nullif(src_geo ->> '$.Country', '') AS src_country,
           nullif(src_geo ->> '$.Province', '') AS src_province,
           nullif(src_geo ->> '$.Lng', '') AS src_longitude,
           nullif(src_geo ->> '$.Lat', '') AS src_latitude,
           nullif(dest_geo ->> '$.Country', '') AS dest_country,
           nullif(dest_geo ->> '$.Province', '') AS dest_province,
           nullif(dest_geo ->> '$.Lng', '') AS dest_longitude,
           nullif(dest_geo ->> '$.Lat', '') AS dest_latitude,
           if(engine = 'IDS', 'online', coalesce(nullif(j ->> '$.Offline_Tag', ''), 'online'))
               AS tag,
           NOT (tag = 'offline' OR (engine = 'WAF' AND tag = 'rule')) AS live,
           if(live, NULL, coalesce(nullif(j ->> '$.Task_Id', ''), '0')) AS task_id,
           concat_ws(':', topic, msg_partition, msg_offset, line_no) AS alert_id,
           CASE tag WHEN 'offline' THEN 'xdr_offline' WHEN 'rule' THEN 'xdr_offline_rule'
                    WHEN 'portscan' THEN 'portscan_xdr' ELSE 'xdr' END AS record_table,
           CASE engine WHEN 'IDS' THEN j ->> '$.Vendor_type'
                       WHEN 'VDS' THEN lower(j ->> '$.Alert.Local_vtype')
                       ELSE j ->> '$.Alert.Attack' END AS sent_class,
           CASE
               WHEN engine = 'IDS' AND sent_class IN (
                   'Privilege-Gain', 'DDos', 'Information-Leak', 'Web-Attack',
                   'Application-Attack', 'CandC', 'Malware', 'Misc-Attack')
                   THEN replace(lower(sent_class), '-', '_')
               WHEN engine = 'VDS' AND sent_class IN (
                   'backdoor', 'trojan', 'risktool', 'spyware', 'malware', 'virus', 'worm',
                   'joke', 'adware', 'hacktool', 'exploit')
                   THEN sent_class
               WHEN engine = 'WAF' AND regexp_full_match(sent_class,
                   'attack-(disclosure|reputation-ip|lfi|sqli|xss|injection-php|generic|rce|'
                   || 'protocol|rfi|fixation)')
                   THEN replace(sent_class[8:], '-', '_')
               WHEN engine = 'WAF' AND sent_class = 'attack-dos' THEN 'ddos'
               WHEN engine = 'WAF'
                   AND regexp_full_match(sent_class, 'attack-reputation-(scanner|scripting|crawler)')
                   THEN 'scaning'
               ELSE 'other'
           END AS alert_class
    FROM records
    WHERE feed = 'alert' AND (
        (topic = 'ids-alert' AND time IS NOT NULL)
        OR (topic IN ('vds-alert', 'waf-alert') AND json_type(j, '$.Alert') = 'OBJECT')
    )
),
ipv4 AS (
    SELECT address, octets,
           octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS number
    FROM (
        SELECT address, try_cast(string_split(address, '.') AS BIGINT[]) AS octets
        FROM (
            SELECT unnest([sip, dip]) AS address FROM traffic
            UNION
            SELECT unnest([src_ip, dest_ip]) FROM alerts
        )
        WHERE regexp_full_match(address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    )
    WHERE list_max(octets) <= 255
),
inside AS (
    SELECT address
    FROM ipv4
    WHERE octets[1] = 10
       OR (octets[1] = 172 AND octets[2] BETWEEN 16 AND 31)
       OR (octets[1] = 192 AND octets[2] = 168)
),
flows AS (
    SELECT *, floor(coalesce(end_time, 0) / 60)::BIGINT * 60 AS minute_start
    FROM traffic
    WHERE topic IN ('xdr', 'xdrHttp', 'xdrFile') AND end_time IS DISTINCT FROM 0
),
flow_counters AS (
    SELECT minute_start, sip, proto, direction,
           sum(if(direction = 'up', up, down))::BIGINT AS flow, count(*) AS sessions
    FROM (SELECT *, unnest(['up', 'down']) AS direction FROM flows)
    GROUP BY ALL
),
scan_records AS (
    SELECT *,
           floor(coalesce(time, 0) / 60)::BIGINT * 60 AS minute_start,
           minute_start + if(time - minute_start > 30, 30, 0) AS bucket_start,
           if(dport IN (80, 443, 6, 17), 'internal', 'external') AS port_class,
           if(port_class = 'internal', 600, 150) AS threshold,
           coalesce(end_time - start_time < 1, false)
               OR (coalesce(server_up, 0) < 200 AND coalesce(server_down, 0) < 200)
               OR coalesce(server_packets, 0) < 5 AS probe,
           coalesce(handshake12, 0) = 1 AND coalesce(handshake23, 0) = 0 AS half_open
    FROM traffic
    WHERE topic = 'xdr' AND dip IN (FROM inside)
),
scan_members AS (
    SELECT *, 'allconn' AS conntype, 'source' AS scantype, sip AS host FROM scan_records WHERE probe
    UNION ALL
    SELECT *, 'allconn', 'direct', dip FROM scan_records WHERE probe
    UNION ALL
    SELECT *, 'semiconn', 'source', sip FROM scan_records WHERE half_open
),
evidence AS (
    SELECT *
    FROM scan_members
    QUALIFY conntype = 'semiconn'
         OR count(*) OVER (PARTITION BY bucket_start, conntype, host, scantype, port_class) > threshold
),
firing_groups AS (
    SELECT bucket_start, conntype, host, scantype, port_class, count(*) AS hits
    FROM evidence
    GROUP BY ALL
),
lateral_links AS MATERIALIZED (
    SELECT DISTINCT sip, dip, time
    FROM traffic
    WHERE sip IN (FROM inside) AND dip IN (FROM inside) AND sip != dip
      AND dport IN (22, 445, 3389) AND handshake12 = 1 AND handshake23 = 1
),
reader_partitions AS (
    SELECT feed, reader, topic, msg_partition, concat(reader, topic, msg_partition) AS reader_name,
           min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
           list(msg_offset) AS held
    FROM messages
    JOIN (VALUES ('alert', 'ids', 'ids-alert'), ('alert', 'vds', 'vds-alert'),
                 ('alert', 'waf', 'waf-alert'), ('traffic', 'portscan', 'xdr'),
                 ('traffic', 'netflow', 'xdr'), ('traffic', 'netflow', 'xdrHttp'),
                 ('traffic', 'netflow', 'xdrFile')) AS readers (feed, reader, topic)
        USING (feed, topic)
    GROUP BY ALL
),
saved_offsets AS (
    SELECT reader_name, max(next_offset) AS saved_offset FROM stored_offsets GROUP BY ALL
),
resume_points AS (
    SELECT *, len([number FOR number IN held IF number >= start_offset]) AS messages
    FROM (
        SELECT *,
               coalesce(saved_offset != -1 AND saved_offset BETWEEN first_offset AND end_offset, false)
                   AS resumed,
               if(resumed, saved_offset, end_offset) AS start_offset
        FROM reader_partitions
        LEFT JOIN saved_offsets USING (reader_name)
    )
),
checks AS (
    SELECT *,
           floor(epoch(checked_at))::BIGINT AS check_time,
           coalesce(sink_max_id, 0) AS mark,
           mark = 0 OR mark IS NOT DISTINCT FROM
               lag(coalesce(sink_max_id, 0)) OVER (PARTITION BY watch_id ORDER BY checked_at) AS stuck
    FROM (SELECT DISTINCT * FROM health_checks)
),
listing_entries AS (
    SELECT watch_id, job, checked_at, check_time, line_no,
           split_part(line, ':', 1) AS topic,
           try_cast(split_part(line, ':', 2) AS INT) AS msg_partition,
           try_cast(split_part(line, ':', 3) AS BIGINT) AS newest_offset
    FROM (
        SELECT *, generate_subscripts(string_split(listing, chr(10)), 1)::INT AS line_no,
               unnest(string_split(listing, chr(10))) AS line
        FROM checks
    )
    WHERE regexp_full_match(line, '[^:]+:[0-9]{1,9}:[0-9]{1,18}')
),
offset_steps AS (
    SELECT watch_id, topic, msg_partition, checked_at, check_time,
           max(newest_offset) - lag(max(newest_offset)) OVER earlier AS rise,
           (epoch_us(checked_at) - lag(epoch_us(checked_at)) OVER earlier) / 1e6 AS elapsed
    FROM listing_entries
    GROUP BY watch_id, topic, msg_partition, checked_at, check_time
    WINDOW earlier AS (PARTITION BY watch_id, topic, msg_partition ORDER BY checked_at)
    QUALIFY rise IS NOT NULL
),
log_entries AS (
    SELECT *,
           CASE WHEN strftime(try_strptime(logged_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     = logged_at
           THEN epoch(try_cast(logged_at AS TIMESTAMP))::BIGINT END AS time
    FROM job_logs
)
