-- Distinct devices with a launch or action per day and hour.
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
events AS (
SELECT post_id, mid,
       nullif(regexp_replace(json_extract_string(doc, '$.uid'), '^\s+|\s+$', '', 'g'), '') AS uid,
       json_extract_string(doc, '$.os') AS os,
       json_extract_string(doc, '$.appid') AS appid,
       json_extract_string(doc, '$.area') AS area,
       json_extract_string(doc, '$.type') AS log_type,
       json_extract_string(doc, '$.evid') AS evid,
       json_extract_string(doc, '$.pgid') AS pgid,
       json_extract_string(doc, '$.npgid') AS npgid,
       json_extract_string(doc, '$.itemid') AS itemid,
       epoch_ms(received_at) AS ts,
       CAST(timezone('UTC', received_at) AS DATE) AS log_date,
       strftime(timezone('UTC', received_at), '%H') AS log_hour
FROM usable
WHERE mid <> '' AND json_extract_string(doc, '$.type') IS DISTINCT FROM 'startup'
)
SELECT log_date, log_hour, count(DISTINCT mid) AS devices
FROM (SELECT log_date, log_hour, mid FROM startups UNION ALL SELECT log_date, log_hour, mid FROM events)
GROUP BY ALL
