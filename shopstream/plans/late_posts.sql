-- Posts more than ten minutes behind the largest receive time of all earlier posts.
WITH marked AS (
    SELECT post_id, received_at,
           max(received_at) OVER (ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS high_water
    FROM app_logs
)
SELECT post_id, received_at, high_water,
       epoch_ms(high_water) - epoch_ms(received_at) AS lateness_ms
FROM marked
WHERE epoch_ms(high_water) - epoch_ms(received_at) > 600000
