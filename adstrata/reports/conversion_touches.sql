-- Every conversion with every impression and click of its journey in the seven days before it.
SELECT sale.id AS conversion_id, touch.*,
       (epoch_us(sale.ingestion_time) - epoch_us(touch.ingestion_time)) / 1e6 AS delay_seconds
FROM {{journey_steps}} AS sale
JOIN {{journey_steps}} AS touch ON sale.user_id = touch.user_id AND sale.advertiser = touch.advertiser
WHERE sale.event_name = 'Downstream Conversion' AND touch.event_name IN ('Impression', 'Click')
  AND touch.step < sale.step AND touch.ingestion_time >= sale.ingestion_time - INTERVAL 7 DAY
