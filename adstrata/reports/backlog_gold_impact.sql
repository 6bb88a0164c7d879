WITH everything AS (
    SELECT *, true AS was_stored FROM silver
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM {{route_bronze_to_silver}} WHERE target_table = 'silver'
), sizes AS (
    SELECT advertiser, count(*) FILTER (was_stored) AS silver_count, count(*) FILTER (NOT was_stored) AS backlog_count
    FROM everything GROUP BY advertiser
)
SELECT later.advertiser, later.metric, earlier.value AS current_value, later.value AS next_value,
       silver_count, backlog_count
FROM (WITH silver AS (SELECT * FROM everything) SELECT * FROM {{gold_ratios}}) AS later
JOIN sizes ON sizes.advertiser IS NOT DISTINCT FROM later.advertiser
LEFT JOIN {{gold_ratios}} AS earlier
    ON earlier.advertiser IS NOT DISTINCT FROM later.advertiser AND earlier.metric = later.metric
WHERE earlier.value IS DISTINCT FROM later.value
