WITH waits AS (
    SELECT date_trunc('hour', ingestion_time) AS ingestion_hour,
           (epoch_us(min(cleaning_time)) - epoch_us(ingestion_time)) / 1e6 AS wait
    FROM bronze
    JOIN (SELECT * FROM silver UNION ALL SELECT * FROM silver_nok) USING (id)
    GROUP BY id, ingestion_time
)
SELECT ingestion_hour, count(*) AS routed_count,
       list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(wait) AS max_seconds, count(*) FILTER (wait > 600) AS overdue_count
FROM waits
WHERE wait IS NOT NULL
GROUP BY ingestion_hour
