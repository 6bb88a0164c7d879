SELECT time_bucket(INTERVAL 10 MINUTE, msg_time) AS window_start, advertiser,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       click_count / nullif(impression_count, 0) AS ctr,
       conversion_count / nullif(impression_count, 0) AS conversion_rate,
       conversion_count / nullif(click_count, 0) AS conversion_click_rate
FROM {{parsed_events}}
WHERE (gender = 'unknown' OR region = 'undefined' OR income = 'unknown') IS NOT TRUE
GROUP BY window_start, advertiser
