WITH ends AS (
    SELECT engine, 'src' AS side, src_ip AS address, src_country AS country,
           src_province AS province, src_longitude AS lng, src_latitude AS lat
    FROM alerts
    WHERE live
    UNION ALL
    SELECT engine, 'dest', dest_ip, dest_country, dest_province, dest_longitude, dest_latitude
    FROM alerts
    WHERE live
)
SELECT engine, side, country, province, count(*) AS alerts, count(DISTINCT address) AS addresses,
       avg(try_cast(lng AS DOUBLE)) FILTER (located) AS longitude,
       avg(try_cast(lat AS DOUBLE)) FILTER (located) AS latitude
FROM (
    SELECT *, regexp_full_match(lng, '-?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AS located
    FROM ends
)
GROUP BY ALL
