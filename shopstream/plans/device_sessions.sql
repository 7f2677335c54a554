-- App sessions: a device's posts with no pause of more than 30 minutes.
WITH posts AS (
    SELECT post_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
    FROM app_logs
), usable AS (
    SELECT post_id, received_at, doc,
           regexp_replace(json_extract_string(doc, '$.mid'), '^\s+|\s+$', '', 'g') AS mid
    FROM posts
    WHERE doc IS NOT NULL AND json_type(doc, '$.mid') = 'VARCHAR'
), visits AS (
    SELECT post_id, mid, received_at, epoch_ms(received_at) AS ts,
           nullif(regexp_replace(json_extract_string(doc, '$.uid'), '^\s+|\s+$', '', 'g'), '') AS uid,
           json_extract_string(doc, '$.type') IS NOT DISTINCT FROM 'startup' AS is_launch
    FROM usable WHERE mid <> ''
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, post_id) <= 1800000 THEN 0 ELSE 1 END AS opens
    FROM visits
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts, post_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT mid, min(received_at) AS session_start, max(received_at) AS session_end,
       max(ts) - min(ts) AS duration_ms, count(*) FILTER (is_launch) AS launches,
       count(*) FILTER (NOT is_launch) AS actions, count(DISTINCT uid) AS accounts
FROM numbered GROUP BY mid, session
