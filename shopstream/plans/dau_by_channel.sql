-- Active devices per day by the OS and channel of their first launch.
WITH posts AS (
    SELECT post_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
    FROM app_logs
), usable AS (
    SELECT post_id, received_at, doc,
           regexp_replace(json_extract_string(doc, '$.mid'), '^\s+|\s+$', '', 'g') AS mid
    FROM posts
    WHERE doc IS NOT NULL AND json_type(doc, '$.mid') = 'VARCHAR'
),
startups AS (
SELECT post_id, mid,
       nullif(regexp_replace(json_extract_string(doc, '$.uid'), '^\s+|\s+$', '', 'g'), '') AS uid,
       json_extract_string(doc, '$.os') AS os,
       json_extract_string(doc, '$.appid') AS appid,
       json_extract_string(doc, '$.area') AS area,
       json_extract_string(doc, '$.ch') AS ch,
       json_extract_string(doc, '$.vs') AS vs,
       json_extract_string(doc, '$.type') AS log_type,
       epoch_ms(received_at) AS ts,
       CAST(timezone('UTC', received_at) AS DATE) AS log_date,
       strftime(timezone('UTC', received_at), '%H') AS log_hour
FROM usable
WHERE mid <> '' AND json_extract_string(doc, '$.type') = 'startup'
),
first_visits AS (
    SELECT log_date, mid, uid, os, appid, area, ch, vs, log_hour, ts, post_id FROM startups
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, post_id) = 1
)
SELECT log_date, os, ch, count(*) AS devices FROM first_visits GROUP BY ALL
