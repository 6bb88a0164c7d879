SELECT id, waiting.id IS NOT NULL AS is_pending, silver.id IS NOT NULL AS in_silver,
       silver_nok.id IS NOT NULL AS in_silver_nok,
       is_pending AND if(target_table = 'silver', in_silver, in_silver_nok) AS blocks_insert
FROM (SELECT * FROM {{judged_bronze}} WHERE NOT processed) AS waiting
FULL JOIN silver USING (id)
FULL JOIN silver_nok USING (id)
WHERE is_pending::INTEGER + in_silver::INTEGER + in_silver_nok::INTEGER >= 2
