WITH covered AS (
    SELECT refresh_time, silver.*
    FROM (
        SELECT DISTINCT advertiser, date_trunc('hour', cleaning_time) + INTERVAL 1 HOUR AS refresh_time FROM silver
    ) AS refreshes
    JOIN silver ON silver.advertiser = refreshes.advertiser AND cleaning_time < refresh_time
)
SELECT advertiser, refresh_time, count(*) AS row_count,
       count(*) FILTER (event_name = 'Click') / nullif(count(*) FILTER (event_name = 'Impression'), 0) AS ctr,
       count(*) FILTER (event_name = 'Downstream Conversion')
           / nullif(count(*) FILTER (event_name = 'Impression'), 0) AS conversion_rate,
       count(*) FILTER (event_name = 'Downstream Conversion')
           / nullif(count(*) FILTER (event_name = 'Click'), 0) AS conversion_click_rate,
       (SELECT location FROM covered
        WHERE advertiser = own.advertiser AND refresh_time = own.refresh_time AND location IS NOT NULL
        GROUP BY location ORDER BY count(*) DESC, location LIMIT 1) AS city_most_engaged,
       (SELECT campaign FROM covered
        WHERE advertiser = own.advertiser AND refresh_time = own.refresh_time AND campaign IS NOT NULL
        GROUP BY campaign ORDER BY count(*) DESC, campaign LIMIT 1)::VARCHAR AS campaign_most_engaged
FROM covered AS own
GROUP BY advertiser, refresh_time
