SELECT id, processed AS old_processed,
       id IN (SELECT id FROM silver UNION ALL SELECT id FROM silver_nok) AS new_processed
FROM bronze
WHERE old_processed IS DISTINCT FROM new_processed
