SELECT layer, count(id) AS row_count, min(id) AS first_id, max(id) AS last_id,
       min(stored) AS first_stored, max(stored) AS last_stored,
       count(*) FILTER (waits) AS pending_count, min(stored) FILTER (waits) AS waiting_since
FROM (
    SELECT 'bronze' AS layer, id, ingestion_time AS stored, NOT processed AS waits FROM bronze
    UNION ALL SELECT 'silver', id, cleaning_time, false FROM silver
    UNION ALL SELECT 'silver_nok', id, cleaning_time, false FROM silver_nok
) RIGHT JOIN (VALUES ('bronze'), ('silver'), ('silver_nok')) AS layers (layer) USING (layer)
GROUP BY layer
