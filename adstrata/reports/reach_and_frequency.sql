SELECT advertiser, count(*) AS reach, count(*) FILTER (frequency >= 3) AS reach_3_plus,
       count(*) FILTER (advertisers = 1) AS exclusive_reach, avg(frequency) AS mean_frequency,
       list(frequency ORDER BY frequency)[(count(*) + 1) // 2] AS median_frequency,
       max(frequency) AS max_frequency
FROM (
    SELECT advertiser, count(*) AS frequency, count(*) OVER (PARTITION BY user_id) AS advertisers
    FROM silver
    WHERE event_name = 'Impression' AND advertiser IS NOT NULL AND user_id IS NOT NULL
    GROUP BY advertiser, user_id
)
GROUP BY advertiser
