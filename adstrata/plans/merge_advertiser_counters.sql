WITH everything AS (
    SELECT *, true AS was_stored FROM silver
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM {{route_bronze_to_silver}} WHERE target_table = 'silver'
)
SELECT * EXCLUDE (row_count),
       (SELECT CASE WHEN bool_and(was_stored) THEN 'kept' WHEN bool_or(was_stored) THEN 'updated'
                    ELSE 'inserted' END
        FROM everything WHERE advertiser IS NOT DISTINCT FROM recount.advertiser) AS merge_action
FROM (WITH silver AS (SELECT * FROM everything) SELECT * FROM {{gold_counters}}) AS recount
