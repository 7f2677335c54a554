-- Log posts no job can use: bad_json when the body is not one JSON object,
-- no_mid when mid is missing, null, not a string or blank.
WITH posts AS (
    SELECT post_id, received_at, body,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
    FROM app_logs
)
SELECT post_id, received_at,
       CASE WHEN doc IS NULL THEN 'bad_json' ELSE 'no_mid' END AS reason,
       body
FROM posts
WHERE doc IS NULL
   OR coalesce(json_type(doc, '$.mid'), 'NULL') <> 'VARCHAR'
   OR regexp_replace(json_extract_string(doc, '$.mid'), '^\s+|\s+$', '', 'g') = ''
