SELECT *, false AS processed
FROM {{stream_route_bronze}}
WHERE id NOT IN (SELECT id FROM silver UNION ALL SELECT id FROM silver_nok)
