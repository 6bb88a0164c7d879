SELECT advertiser,
       clicks / nullif(shown, 0) AS ctr,
       sales / nullif(shown, 0) AS conversion_rate,
       sales / nullif(clicks, 0) AS conversion_click_rate,
       men / nullif(named * women, 0) AS male_female_rate,
       b / nullif(named * (2 * a + c + d + e), 0) AS income_25k_50k_rate,
       a / nullif(named * banded, 0) AS income_25k_below_rate,
       c / nullif(named * banded, 0) AS income_50k_75k_rate,
       d / nullif(named * banded, 0) AS income_75k_99k_rate,
       e / nullif(named * banded, 0) AS income_100k_above_rate,
       (SELECT location FROM silver WHERE advertiser = counted.advertiser AND location IS NOT NULL
        GROUP BY location ORDER BY count(*) DESC, location LIMIT 1) AS city_most_engaged,
       (SELECT campaign FROM silver WHERE advertiser = counted.advertiser AND campaign IS NOT NULL
        GROUP BY campaign ORDER BY count(*) DESC, campaign LIMIT 1)::VARCHAR AS campaign_most_engaged
FROM (
    SELECT *, a + b + c + d + e AS banded, (advertiser IS NOT NULL)::INTEGER AS named
    FROM {{gold_counters}} AS counters(advertiser, n, shown, clicks, sales, men, women, a, b, c, d, e)
) AS counted
