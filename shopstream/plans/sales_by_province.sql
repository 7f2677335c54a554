-- Orders and amount per day and province id, with the province name.
WITH entries AS (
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
)
, parsed AS (SELECT id,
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
FROM orders)
SELECT o.create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS amount
FROM parsed o LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id
GROUP BY o.create_date, o.province_id, p.name
