SELECT ratios.advertiser, metric, row_count
FROM (
    SELECT * FROM (SELECT * EXCLUDE (city_most_engaged, campaign_most_engaged) FROM {{refresh_gold}})
    UNPIVOT INCLUDE NULLS (ratio FOR metric IN (COLUMNS(* EXCLUDE (advertiser))))
) AS ratios
JOIN {{gold_counters}} AS counters ON ratios.advertiser IS NOT DISTINCT FROM counters.advertiser
WHERE ratio IS NULL
  AND (ratios.advertiser IS NOT NULL OR metric IN ('ctr', 'conversion_rate', 'conversion_click_rate'))
