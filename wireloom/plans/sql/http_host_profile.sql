WITH requests AS (
    SELECT sip, lower(j ->> '$.Http.Host') AS host, nullif(j ->> '$.Http.Url', '') AS url,
           nullif(j ->> '$.Http.UserAgent', '') AS agent,
           try_cast(j ->> '$.Http.StateCode' AS BIGINT) AS status,
           try_cast(j ->> '$.Http.ContentLen' AS BIGINT) AS content_length
    FROM traffic
    WHERE host != ''
)
SELECT host, count(*) AS requests, count(DISTINCT sip) AS clients, count(DISTINCT url) AS urls,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       coalesce(sum(content_length), 0)::BIGINT AS content_bytes,
       first(agent ORDER BY uses DESC, agent) AS top_user_agent
FROM (SELECT *, count(agent) OVER (PARTITION BY host, agent) AS uses FROM requests)
GROUP BY ALL
