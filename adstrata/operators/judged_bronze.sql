-- Bronze with the target table and the location that the quality rule gives each row.
SELECT *,
       CASE WHEN gender = 'unknown' OR region = 'undefined' OR income = 'unknown'
            THEN 'silver_nok' ELSE 'silver' END AS target_table,
       region || if(target_table = 'silver', ' - ', '-') || country AS location
FROM bronze
