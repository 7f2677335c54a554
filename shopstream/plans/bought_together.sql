-- Pairs of products in the same order, with their lift.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
), images AS (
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
    FROM images WHERE len(img) > 0
), lines AS (
    SELECT id, order_id, sku_id, sku_name, img_url,
           CASE WHEN regexp_full_match(order_price, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS order_price,
           CASE WHEN regexp_full_match(sku_num, '[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
           arrived_at, seq
    FROM line_fields
    WHERE coalesce(id, '') <> '' AND coalesce(order_id, '') <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, image_no DESC) = 1
), baskets AS (
    SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id <> ''
), each AS (
    SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id
), pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each a ON a.sku_id = sku_a JOIN each b ON b.sku_id = sku_b
