SELECT time_bucket(INTERVAL 10 MINUTE, ingestion_time) + INTERVAL 10 MINUTE AS due_time,
       count(*) AS pending_count,
       count(*) FILTER (target_table = 'silver') AS clean_count,
       count(*) FILTER (target_table = 'silver_nok') AS rejected_count,
       (sum(count(*)) OVER (ORDER BY due_time NULLS LAST))::BIGINT AS backlog_count
FROM {{judged_bronze}}
WHERE NOT processed
GROUP BY due_time
