WITH caught_up AS (
    SELECT * FROM silver
    UNION ALL BY NAME SELECT * FROM {{route_bronze_to_silver}} WHERE target_table = 'silver'
)
SELECT * FROM (WITH silver AS (SELECT * FROM caught_up) SELECT * FROM {{refresh_gold}})
