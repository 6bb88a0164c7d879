-- The bronze rows that can be placed in a journey, each with its place in it.
SELECT *, row_number() OVER (PARTITION BY user_id, advertiser ORDER BY ingestion_time, id) AS step
FROM bronze
WHERE user_id IS NOT NULL AND advertiser IS NOT NULL AND ingestion_time IS NOT NULL
