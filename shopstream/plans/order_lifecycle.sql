-- Latest image of each order, and when it first had each later status.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
), images AS (
    SELECT seq, unnest(row_images) AS img, generate_subscripts(row_images, 1) - 1 AS image_no
    FROM entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND op IN ('INSERT', 'UPDATE')
), fields AS (
    SELECT seq, image_no,
           list_filter(img, lambda x: x.name = 'id')[-1].value AS order_id,
           list_filter(img, lambda x: x.name = 'user_id')[-1].value AS user_id,
           list_filter(img, lambda x: x.name = 'order_status')[-1].value AS status,
           list_filter(img, lambda x: x.name = 'total_amount')[-1].value AS total_amount,
           list_filter(img, lambda x: x.name = 'create_time')[-1].value AS create_time,
           list_filter(img, lambda x: x.name = 'operate_time')[-1].value AS operate_time
    FROM images WHERE len(img) > 0
), typed AS (
    SELECT seq, image_no, order_id, user_id, status,
           CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
           CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created,
           CASE WHEN regexp_full_match(operate_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(operate_time, '%Y-%m-%d %H:%M:%S') END AS operated
    FROM fields WHERE coalesce(order_id, '') <> ''
), latest AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC, image_no DESC) = 1
), steps AS (
    SELECT order_id, min(operated) FILTER (status = '1002') AS paid,
           min(operated) FILTER (status = '1003') AS cancelled, min(operated) FILTER (status = '1004') AS shipped
    FROM typed GROUP BY order_id
)
SELECT order_id, user_id, status, total_amount, timezone('UTC', created) AS created_at,
       timezone('UTC', paid) AS paid_at, timezone('UTC', shipped) AS shipped_at,
       timezone('UTC', cancelled) AS cancelled_at,
       CAST(epoch(paid) - epoch(created) AS BIGINT) AS seconds_to_pay
FROM latest JOIN steps USING (order_id)
