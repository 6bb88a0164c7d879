WITH visits AS (
    SELECT advertiser, user_id, date_trunc('week', cleaning_time)::DATE AS monday,
           min(monday) OVER (PARTITION BY advertiser, user_id) AS cohort_week
    FROM silver
    WHERE advertiser IS NOT NULL AND user_id IS NOT NULL AND cleaning_time IS NOT NULL
), cohorts AS (
    SELECT advertiser, cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL
)
SELECT advertiser, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (advertiser, cohort_week)
GROUP BY advertiser, cohort_week, week_offset, cohort_users
