WITH objects AS (
    SELECT sip AS address, json_extract(j, '$.Conn.SipInfo') AS geo, time FROM traffic
    UNION ALL
    SELECT dip, json_extract(j, '$.Conn.DipInfo'), time FROM traffic
),
sightings AS (
    SELECT address, geo_key, nullif(geo ->> geo_key, '') AS seen, coalesce(time, 0) AS seen_at
    FROM (
        SELECT *, unnest([
            'Country', 'Province', 'Organization', 'Network', 'Lng', 'Lat', 'TimeZone', 'UTC',
            'RegionalismCode', 'PhoneCode', 'CountryCode', 'ContinentCode']) AS geo_key
        FROM objects
        WHERE address IS NOT NULL AND geo IS NOT NULL
    )
)
SELECT address, geo_key, first(seen ORDER BY seen_at DESC, seen DESC) AS geo_value,
       max(seen_at) AS as_of, count(DISTINCT seen) AS versions
FROM sightings
WHERE seen IS NOT NULL
GROUP BY ALL
