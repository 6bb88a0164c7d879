WITH compared AS (
    SELECT today.*, sum(past.click_count) AS past_clicks, sum(past.impression_count) AS past_impressions
    FROM {{daily_counts}} AS today
    JOIN {{daily_counts}} AS past
      ON past.advertiser = today.advertiser AND today.event_date - past.event_date BETWEEN 1 AND 7
    GROUP BY ALL
), scaled AS (
    SELECT *, impression_count * past_clicks AS expected, click_count * past_impressions - expected AS excess
    FROM compared
)
SELECT advertiser, event_date, impression_count, click_count, expected / past_impressions AS expected_clicks,
       if(excess > 0, 'high', 'low') AS direction
FROM scaled
WHERE past_impressions > 0
  AND (click_count >= 5 OR expected >= 5 * past_impressions)
  AND excess * excess > 9 * expected * past_impressions
