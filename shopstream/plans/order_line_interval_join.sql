-- Order lines paired with their order when both arrived within 600 s.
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
), line_images AS (
    SELECT seq, arrived_at, op, unnest(row_images) AS img,
           generate_subscripts(row_images, 1) - 1 AS image_no
    FROM entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'order_detail' AND op IN ('INSERT')
), line_fields AS (
    SELECT seq, image_no, arrived_at,
           list_filter(img, lambda x: x.name = 'id')[-1].value AS id,
           list_filter(img, lambda x: x.name = 'order_id')[-1].value AS order_id,
           list_filter(img, lambda x: x.name = 'sku_id')[-1].value AS sku_id,
           list_filter(img, lambda x: x.name = 'sku_name')[-1].value AS sku_name,
           list_filter(img, lambda x: x.name = 'img_url')[-1].value AS img_url,
           list_filter(img, lambda x: x.name = 'order_price')[-1].value AS order_price,
           list_filter(img, lambda x: x.name = 'sku_num')[-1].value AS sku_num
    FROM line_images WHERE len(img) > 0
), lines AS (
    SELECT id, order_id, sku_id, sku_name, img_url,
           CASE WHEN regexp_full_match(order_price, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS order_price,
           CASE WHEN regexp_full_match(sku_num, '[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
           arrived_at, seq
    FROM line_fields
    WHERE coalesce(id, '') <> '' AND coalesce(order_id, '') <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, image_no DESC) = 1
), pairs AS (
    SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status,
           timezone('UTC', o.created) AS create_time, o.user_id, l.sku_id, l.sku_name,
           l.order_price AS sku_price, CAST(o.created AS DATE) AS dt,
           o.arrived_at AS order_arrived_at, l.arrived_at AS line_arrived_at
    FROM lines l JOIN orders o ON l.order_id = o.id
)
SELECT * FROM pairs WHERE abs(epoch_ms(line_arrived_at) - epoch_ms(order_arrived_at)) <= 600000
