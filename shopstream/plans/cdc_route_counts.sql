-- Distinct change entries and their row images per arrival day, type, table and operation.
WITH e AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, entry_type, table_name, op,
       CASE WHEN entry_type = 'ROWDATA' AND table_name = 'order_info' AND op = 'INSERT' THEN 'order'
            WHEN entry_type = 'ROWDATA' AND table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
            WHEN entry_type = 'ROWDATA' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user'
            ELSE 'dropped' END AS route,
       count(*) AS entries,
       sum(coalesce(len(row_images), 0)) AS images
FROM e
GROUP BY ALL
