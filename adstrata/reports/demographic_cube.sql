SELECT grouping(advertiser, gender, income)::INTEGER AS total_mask, advertiser, gender, income,
       count(*) AS row_count,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       click_count / nullif(impression_count, 0) AS ctr,
       conversion_count / nullif(impression_count, 0) AS conversion_rate,
       conversion_count / nullif(click_count, 0) AS conversion_click_rate
FROM silver
GROUP BY CUBE (advertiser, gender, income)
HAVING count(*) > 0
