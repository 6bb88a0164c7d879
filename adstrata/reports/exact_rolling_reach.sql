-- The counts that approx_rolling_reach estimates.
WITH shown AS (
    SELECT advertiser, cleaning_time::DATE AS shown_on, user_id FROM silver
    WHERE event_name = 'Impression' AND user_id IS NOT NULL)
SELECT advertiser, today, count(DISTINCT user_id) FILTER (shown_on = today) AS one_day,
       count(DISTINCT user_id) FILTER (shown_on > today - 7) AS seven_days, count(DISTINCT user_id) AS ever
FROM (SELECT DISTINCT advertiser, shown_on AS today FROM shown) JOIN shown USING (advertiser)
WHERE shown_on <= today GROUP BY ALL
