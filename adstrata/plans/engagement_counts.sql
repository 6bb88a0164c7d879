SELECT advertiser, false AS by_campaign, location, NULL::INTEGER AS campaign, count(*) AS row_count
FROM silver GROUP BY advertiser, location
UNION ALL
SELECT advertiser, true, NULL, campaign, count(*)
FROM silver GROUP BY advertiser, campaign
