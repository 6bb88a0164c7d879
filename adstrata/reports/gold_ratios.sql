-- Gold's nine ratios, one row each.
SELECT advertiser, metric, value
FROM (SELECT * EXCLUDE (city_most_engaged, campaign_most_engaged) FROM {{refresh_gold}})
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (advertiser))))
