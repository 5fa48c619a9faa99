WITH RECURSIVE nodes AS (
    SELECT topic, msg_partition, msg_offset, line_no, NULL::VARCHAR AS path, j AS node
    FROM records
    WHERE feed = 'alert'
    UNION ALL
    SELECT topic, msg_partition, msg_offset, line_no,
           concat_ws('___', path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT topic, msg_partition, msg_offset, line_no, path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'flag'
            WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number' END AS leaf_kind,
       if(leaf_kind = 'number', regexp_replace(node ->> '$', '\.0$', ''), node ->> '$') AS leaf_value
FROM nodes
WHERE json_type(node) != 'OBJECT'
