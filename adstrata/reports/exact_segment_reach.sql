-- The counts that approx_segment_reach estimates.
SELECT grouping(gender, income, location) AS mask, gender, income, location, count(*) AS n,
       count(DISTINCT user_id) AS users
FROM silver WHERE user_id IS NOT NULL GROUP BY CUBE (gender, income, location)
