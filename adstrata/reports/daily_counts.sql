SELECT advertiser, cleaning_time::DATE AS event_date,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count
FROM silver
WHERE advertiser IS NOT NULL AND cleaning_time IS NOT NULL
GROUP BY ALL
