WITH calendar AS (
    SELECT advertiser,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM {{daily_counts}}
    GROUP BY advertiser
), filled AS (
    SELECT advertiser, event_date, coalesce(COLUMNS('_count$'), 0)
    FROM calendar LEFT JOIN {{daily_counts}} USING (advertiser, event_date)
)
SELECT *, click_count / nullif(impression_count, 0) AS ctr,
       sum(click_count) OVER seven_days / nullif(sum(impression_count) OVER seven_days, 0) AS ctr_7d,
       sum(conversion_count) OVER seven_days / nullif(sum(impression_count) OVER seven_days, 0)
           AS conversion_rate_7d
FROM filled
WINDOW seven_days AS (PARTITION BY advertiser ORDER BY event_date ROWS 6 PRECEDING)
