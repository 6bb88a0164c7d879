SELECT advertiser, campaign, count(*) AS row_count,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       click_count / nullif(impression_count, 0) AS ctr,
       conversion_count / nullif(impression_count, 0) AS conversion_rate,
       conversion_count / nullif(click_count, 0) AS conversion_click_rate,
       (row_number() OVER (PARTITION BY advertiser ORDER BY count(*) DESC, campaign))::INTEGER AS campaign_rank,
       ctr / (SELECT nullif(count(*) FILTER (event_name = 'Click'), 0)
                         / nullif(count(*) FILTER (event_name = 'Impression'), 0)
              FROM silver WHERE advertiser = own.advertiser AND campaign <> own.campaign) AS ctr_lift
FROM silver AS own
WHERE advertiser IS NOT NULL AND campaign IS NOT NULL
GROUP BY advertiser, campaign
