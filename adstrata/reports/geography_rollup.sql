SELECT ['region', 'country', 'advertiser'][1 + grouping(region) + grouping(country)] AS geo_level,
       advertiser, country, region,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       click_count / nullif(impression_count, 0) AS ctr
FROM {{judged_bronze}}
WHERE target_table = 'silver'
GROUP BY advertiser, ROLLUP (country, region)
