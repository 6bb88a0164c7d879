SELECT time_bucket(INTERVAL 10 MINUTE, msg_time) - to_minutes(earlier) AS window_start, count(*) AS row_count,
       count(*) FILTER (gender = 'unknown') AS unknown_gender_count,
       count(*) FILTER (region = 'undefined') AS undefined_region_count,
       count(*) FILTER (income = 'unknown') AS unknown_income_count,
       count(*) FILTER (gender = 'unknown' OR region = 'undefined' OR income = 'unknown') AS rejected_count,
       rejected_count / row_count AS reject_rate
FROM (SELECT *, unnest(range(0, 60, 10)) AS earlier FROM {{parsed_events}})
GROUP BY window_start
