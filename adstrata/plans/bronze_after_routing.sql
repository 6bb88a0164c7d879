SELECT * REPLACE (if(processed = false, true, processed) AS processed) FROM bronze
