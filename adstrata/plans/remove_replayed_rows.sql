WITH marked AS (
    SELECT id, ingestion_time,
           (user_id, event_name, advertiser, campaign, gender, income, page_url, region, country) AS content,
           coalesce(ingestion_time - lag(ingestion_time) OVER (PARTITION BY content ORDER BY ingestion_time, id)
                        <= INTERVAL 10 MINUTE, false) AS is_replay
    FROM bronze
    WHERE ingestion_time IS NOT NULL
)
SELECT id,
       last_value(if(is_replay, NULL, id) IGNORE NULLS) OVER copies AS kept_id,
       (epoch_us(ingestion_time)
           - max(if(is_replay, NULL, epoch_us(ingestion_time))) OVER copies) / 1e6 AS delay_seconds
FROM marked
WINDOW copies AS (PARTITION BY content ORDER BY ingestion_time, id)
QUALIFY is_replay
