SELECT advertiser, exposure, count(*) AS impression_count, count(*) FILTER (clicked) AS clicked_count,
       clicked_count / impression_count AS click_rate
FROM (
    SELECT advertiser, event_name,
           least(count(*) FILTER (event_name = 'Impression') OVER journey, 10)::INTEGER AS exposure,
           lead(event_name) OVER journey = 'Click'
               AND lead(ingestion_time) OVER journey <= ingestion_time + INTERVAL 30 MINUTE AS clicked
    FROM {{journey_steps}}
    WHERE event_name IN ('Impression', 'Click')
    WINDOW journey AS (PARTITION BY user_id, advertiser ORDER BY step)
)
WHERE event_name = 'Impression'
GROUP BY advertiser, exposure
