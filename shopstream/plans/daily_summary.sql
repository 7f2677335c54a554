-- One row per day with launches, dau, new devices, orders and amount.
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
),
entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
), images AS (
    SELECT seq, arrived_at, op, unnest(row_images) AS img,
           generate_subscripts(row_images, 1) - 1 AS image_no
    FROM entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND op IN ('INSERT')
), fields AS (
    SELECT seq, image_no, arrived_at,
           list_filter(img, lambda x: x.name = 'id')[-1].value AS id,
           list_filter(img, lambda x: x.name = 'province_id')[-1].value AS province_id,
           list_filter(img, lambda x: x.name = 'consignee')[-1].value AS consignee,
           list_filter(img, lambda x: x.name = 'order_comment')[-1].value AS order_comment,
           list_filter(img, lambda x: x.name = 'consignee_tel')[-1].value AS consignee_tel,
           list_filter(img, lambda x: x.name = 'order_status')[-1].value AS order_status,
           list_filter(img, lambda x: x.name = 'payment_way')[-1].value AS payment_way,
           list_filter(img, lambda x: x.name = 'user_id')[-1].value AS user_id,
           list_filter(img, lambda x: x.name = 'img_url')[-1].value AS img_url,
           list_filter(img, lambda x: x.name = 'total_amount')[-1].value AS total_amount,
           list_filter(img, lambda x: x.name = 'expire_time')[-1].value AS expire_time,
           list_filter(img, lambda x: x.name = 'delivery_address')[-1].value AS delivery_address,
           list_filter(img, lambda x: x.name = 'create_time')[-1].value AS create_time,
           list_filter(img, lambda x: x.name = 'operate_time')[-1].value AS operate_time,
           list_filter(img, lambda x: x.name = 'tracking_no')[-1].value AS tracking_no,
           list_filter(img, lambda x: x.name = 'parent_order_id')[-1].value AS parent_order_id,
           list_filter(img, lambda x: x.name = 'out_trade_no')[-1].value AS out_trade_no,
           list_filter(img, lambda x: x.name = 'trade_body')[-1].value AS trade_body
    FROM images WHERE len(img) > 0
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created
    FROM fields
), orders AS (
    SELECT * FROM typed
    WHERE coalesce(id, '') <> '' AND created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, image_no DESC) = 1
),
parsed AS (
SELECT id,
       province_id,
       consignee,
       order_comment,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) END AS consignee_tel,
       order_status,
       payment_way,
       user_id,
       img_url,
       CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
       expire_time,
       delivery_address,
       timezone('UTC', created) AS create_time,
       operate_time,
       tracking_no,
       parent_order_id,
       out_trade_no,
       trade_body,
       CAST(created AS DATE) AS create_date,
       strftime(created, '%H') AS create_hour,
       arrived_at,
       seq
FROM orders
),
firsts AS (SELECT mid, min(log_date) AS log_date FROM startups GROUP BY mid),
new_per_day AS (
    SELECT d.log_date, count(f.mid) AS new_devices
    FROM (SELECT DISTINCT log_date FROM startups) d LEFT JOIN firsts f USING (log_date)
    GROUP BY d.log_date
),
s AS (SELECT log_date AS report_date, count(*) AS launches, count(DISTINCT mid) AS dau FROM startups GROUP BY 1),
o AS (SELECT create_date AS report_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount FROM parsed GROUP BY 1),
days AS (SELECT report_date FROM s UNION SELECT report_date FROM o)
SELECT d.report_date, coalesce(s.launches, 0) AS launches, coalesce(s.dau, 0) AS dau,
       coalesce(n.new_devices, 0) AS new_devices, coalesce(o.orders, 0) AS orders, o.amount
FROM days d LEFT JOIN s USING (report_date) LEFT JOIN o USING (report_date)
LEFT JOIN new_per_day n ON n.log_date = d.report_date
