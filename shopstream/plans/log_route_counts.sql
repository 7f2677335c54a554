-- Posts per ingest day (UTC) and route.
WITH posts AS (
    SELECT received_at,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
    FROM app_logs
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date,
       CASE WHEN doc IS NULL THEN 'rejected'
            WHEN json_extract_string(doc, '$.type') IS NOT DISTINCT FROM 'startup' THEN 'startup'
            ELSE 'event' END AS route,
       count(*) AS posts
FROM posts
GROUP BY ALL
