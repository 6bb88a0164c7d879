WITH caught_up AS (
    SELECT * FROM silver
    UNION ALL BY NAME SELECT * FROM {{route_bronze_to_silver}} WHERE target_table = 'silver'
    UNION ALL BY NAME SELECT * FROM {{silver_from_topic}}
)
SELECT *, (SELECT count(*) FROM caught_up WHERE advertiser IS NOT DISTINCT FROM gold.advertiser) AS silver_count
FROM (WITH silver AS (SELECT * FROM caught_up) SELECT * FROM {{refresh_gold}}) AS gold
