-- Routed images that cannot be typed, with the first applicable reason.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
), routed AS (
    SELECT seq, row_images,
           CASE WHEN table_name = 'order_info' AND op = 'INSERT' THEN 'order'
                WHEN table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
                WHEN table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user' END AS topic
    FROM entries WHERE entry_type = 'ROWDATA'
), imgs AS (
    SELECT seq, topic, unnest(row_images) AS img, generate_subscripts(row_images, 1) - 1 AS image_no
    FROM routed WHERE topic IS NOT NULL
), checked AS (
    SELECT seq, CAST(image_no AS INTEGER) AS image_no, topic,
           CASE WHEN coalesce(list_filter(img, lambda x: x.name = 'id')[-1].value, '') = '' THEN 'no_id'
                WHEN topic = 'order_detail' AND coalesce(list_filter(img, lambda x: x.name = 'order_id')[-1].value, '') = '' THEN 'no_order_id'
                WHEN topic = 'order' AND NOT coalesce(regexp_full_match(list_filter(img, lambda x: x.name = 'create_time')[-1].value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND try_strptime(list_filter(img, lambda x: x.name = 'create_time')[-1].value, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_create_time'
           END AS reason
    FROM imgs WHERE len(img) > 0
)
SELECT * FROM checked WHERE reason IS NOT NULL
