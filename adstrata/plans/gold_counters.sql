SELECT advertiser,
       count(*) AS row_count,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       count(*) FILTER (gender = 'Male') AS male_count,
       count(*) FILTER (gender = 'Female') AS female_count,
       count(*) FILTER (income = '25k and below') AS income_25k_below_count,
       count(*) FILTER (income = '25k - 50k') AS income_25k_50k_count,
       count(*) FILTER (income = '50k - 75k') AS income_50k_75k_count,
       count(*) FILTER (income = '75k - 99k') AS income_75k_99k_count,
       count(*) FILTER (income = '100k+') AS income_100k_above_count
FROM silver
GROUP BY advertiser
