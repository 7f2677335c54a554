-- Every valid captured user insert and update.
WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq
), user_images AS (
    SELECT seq, arrived_at, op, unnest(row_images) AS img,
           generate_subscripts(row_images, 1) - 1 AS image_no
    FROM entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
), user_fields AS (
    SELECT seq, image_no, arrived_at, op,
           list_filter(img, lambda x: x.name = 'id')[-1].value AS id,
           list_filter(img, lambda x: x.name = 'login_name')[-1].value AS login_name,
           list_filter(img, lambda x: x.name = 'user_level')[-1].value AS user_level,
           list_filter(img, lambda x: x.name = 'birthday')[-1].value AS birthday,
           list_filter(img, lambda x: x.name = 'gender')[-1].value AS gender
    FROM user_images WHERE len(img) > 0
), users AS (
    SELECT seq, CAST(image_no AS INTEGER) AS image_no, id, login_name, user_level,
           CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END AS birthday,
           gender, op, arrived_at AS changed_at
    FROM user_fields
    WHERE coalesce(id, '') <> ''
)
SELECT * FROM users
