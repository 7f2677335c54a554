-- One alert per device and minute: the earliest alerting window.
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
),
win AS (
    SELECT e.*, s AS start_ms
    FROM events e, unnest(generate_series(
        CAST(ceil((e.ts - 300000 + 1) / 10000) AS BIGINT) * 10000,
        CAST(floor(e.ts / 10000) AS BIGINT) * 10000, 10000)) t(s)
),
activity AS (
    SELECT make_timestamp(start_ms * 1000) AS window_start,
           make_timestamp((start_ms + 300000) * 1000) AS window_end, mid,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
           coalesce(list(evid ORDER BY ts, post_id) FILTER (WHERE evid IS NOT NULL), []) AS events,
           coalesce(bool_or(evid = 'clickItem'), false) AS clicked
    FROM win GROUP BY start_ms, mid
),
throttled AS (
    SELECT mid || '_' || CAST((epoch_ms(window_end) - 1) // 60000 AS VARCHAR) AS alert_id, mid,
           (epoch_ms(window_end) - 1) // 60000 AS alert_minute, window_start, window_end,
           uids, item_ids, events, epoch_ms(window_end) AS ts
    FROM activity WHERE len(uids) >= 3 AND NOT clicked
    QUALIFY row_number() OVER (PARTITION BY mid, (epoch_ms(window_end) - 1) // 60000 ORDER BY window_start) = 1
)
SELECT * FROM throttled
