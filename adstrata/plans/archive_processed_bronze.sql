SELECT ingestion_time::DATE AS ingestion_date,
       count(*) FILTER (archived) AS archived_count,
       count(*) FILTER (archived IS NOT TRUE) AS kept_count,
       min(id) FILTER (archived) AS first_id,
       max(id) FILTER (archived) AS last_id
FROM (
    SELECT *, processed AND ingestion_time IS NOT NULL
                  AND id IN (SELECT id FROM silver UNION ALL SELECT id FROM silver_nok) AS archived
    FROM bronze
)
GROUP BY ALL
