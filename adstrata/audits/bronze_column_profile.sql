SELECT ingestion_date, field_name, count(*) AS row_count, count(*) - count(field_value) AS null_count,
       count(*) FILTER (field_value = '') AS empty_count, count(DISTINCT field_value) AS distinct_count,
       max(length(field_value))::INTEGER AS max_length
FROM (
    SELECT ingestion_time::DATE AS ingestion_date, COLUMNS(* EXCLUDE (id, ingestion_time, processed))::VARCHAR
    FROM bronze
) UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
GROUP BY ALL
