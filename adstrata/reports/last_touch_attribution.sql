SELECT bronze.id AS conversion_id, bronze.user_id, bronze.advertiser,
       coalesce(touch.event_name, 'none') AS touch_type, touch.id AS touch_id,
       touch.campaign AS touch_campaign, delay_seconds
FROM bronze
LEFT JOIN (
    SELECT DISTINCT ON (conversion_id) * FROM {{conversion_touches}} ORDER BY event_name = 'Click' DESC, step DESC
) AS touch ON touch.conversion_id = bronze.id
WHERE bronze.event_name = 'Downstream Conversion'
