WITH repeats AS (
    SELECT id FROM {{journey_steps}}
    WHERE event_name = 'Click'
    QUALIFY ingestion_time - lag(ingestion_time) OVER (PARTITION BY user_id, advertiser ORDER BY step)
                <= INTERVAL 60 SECOND
)
SELECT advertiser, count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count, count(repeats.id) AS repeat_count,
       click_count / nullif(impression_count, 0) AS ctr,
       (click_count - repeat_count) / nullif(impression_count, 0) AS filtered_ctr
FROM bronze LEFT JOIN repeats ON bronze.id = repeats.id
WHERE advertiser IS NOT NULL
GROUP BY advertiser
