WITH level_0 AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY advertiser, gender, income, location) >= 10 AS safe
    FROM silver WHERE advertiser IS NOT NULL AND user_id IS NOT NULL
), level_1 AS (
    SELECT * REPLACE (
        NULL AS location, count(DISTINCT user_id) OVER (PARTITION BY advertiser, gender, income) >= 10 AS safe
    ) FROM level_0 WHERE NOT level_0.safe
), level_2 AS (
    SELECT * REPLACE (NULL AS income, count(DISTINCT user_id) OVER (PARTITION BY advertiser, gender) >= 10 AS safe)
    FROM level_1 WHERE NOT level_1.safe
), level_3 AS (
    SELECT * REPLACE (NULL AS gender, count(DISTINCT user_id) OVER (PARTITION BY advertiser) >= 10 AS safe)
    FROM level_2 WHERE NOT level_2.safe
)
SELECT advertiser, hidden_fields, gender, income, location, count(DISTINCT user_id) AS user_count,
       count(*) AS row_count, count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count
FROM (
    SELECT *, 0 AS hidden_fields FROM level_0 UNION ALL SELECT *, 1 FROM level_1
    UNION ALL SELECT *, 2 FROM level_2 UNION ALL SELECT *, 3 FROM level_3
)
WHERE safe GROUP BY ALL
