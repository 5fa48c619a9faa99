WITH RECURSIVE links AS (
    SELECT src_ip AS address, dest_ip AS neighbour FROM alerts WHERE live AND src_ip != dest_ip
    UNION ALL
    SELECT dest_ip, src_ip FROM alerts WHERE live AND src_ip != dest_ip
),
reached AS (
    SELECT address, address AS origin FROM links GROUP BY address HAVING address < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (address)
),
members AS (
    SELECT address, component, count(*) AS link_ends, count(DISTINCT neighbour) AS neighbours
    FROM links
    JOIN (SELECT address, min(origin) AS component FROM reached GROUP BY ALL) USING (address)
    GROUP BY ALL
)
SELECT address, component, count(*) OVER whole AS component_size,
       (sum(link_ends) OVER whole // 2)::BIGINT AS component_alerts, neighbours
FROM members
WINDOW whole AS (PARTITION BY component)
